"""hierloom: turn coded, hierarchical survey tables into one nested, analysis-ready table.

The library is a set of DataFrame-to-DataFrame functions. The census job
(dwellings 1:N households 1:N persons, decoded with a codebook and a territory
dictionary) is one configuration of them; see ``hierloom.plans.denormalize``.
"""

__version__ = "0.1.0"
