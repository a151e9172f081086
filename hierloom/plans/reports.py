"""Census reports over the job's result and its inputs.

Each function takes a ``CensusJob`` and returns a DataFrame. Reports on
persons' own columns read ``job.persons_alone()``, which needs no join; those
on households or dwellings as well read ``job.flat_output()``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom import census
from hierloom.functions.expressions import age_band, sentinel_to_int
from hierloom.operators.decode import decode_columns, resolve_territory
from hierloom.operators.hierarchy import first_per_key, valid_rows
from hierloom.operators.reports import count_by, distribution, top_n, with_share
from hierloom.plans.denormalize import CensusJob
from hierloom.sinks.writers import stored


def population_by_region_sex_dwelling_type(job: CensusJob) -> DataFrame:
    """Persons per region name, sex and type of dwelling (NULL where unknown)."""
    out = job.flat_output()
    return count_by(out, {"region": F.col("ubicacion.region"), "sexo": "sexo",
                          "p2_tipo_vivienda": "hogar_vivienda_p2_tipo_vivienda"}, "persons")


def population_pyramid(job: CensusJob) -> DataFrame:
    """Persons per region, sex and five-year age band ('suppressed' for -1)."""
    out = job.persons_alone()
    return count_by(out, {"region": F.col("ubicacion.region"), "sexo": "sexo",
                          "age_band": age_band(F.col("edad"))}, "persons")


def sex_by_region(job: CensusJob) -> DataFrame:
    """Counts and shares of output persons by region name and sex."""
    return distribution(job.persons_alone(), {"region": "ubicacion.region", "sexo": "sexo"})


def _counted_persons(job: CensusJob) -> DataFrame:
    """The household keys of all valid persons, each once with its number of ``persons``.

    Reports that only count persons join these rows in their place: they are
    fewer and narrower, and no household is large among them.
    """
    persons = valid_rows(job.tables.persons, census.PERSON_KEY)
    return stored(persons.groupBy(*census.HOUSEHOLD_KEY).agg(F.count("*").alias("persons")), "counted-persons")


def household_size_distribution(job: CensusJob) -> DataFrame:
    """Households per region and number of persons enumerated in them."""
    households = job.flat_output(_counted_persons(job)).where(F.col("has_hogar"))
    return count_by(households, {"region": "hogar_ubicacion.region", "household_size": "persons"}, "households")


def overcrowding_by_commune(job: CensusJob) -> DataFrame:
    """Share of dwellings (one row per id) in each overcrowding class, per commune."""
    dwellings = job.enrich(job.dwelling_winners())
    counted = count_by(dwellings, {"comuna": F.col("ubicacion.comuna"),
                                   "indice_hacinamiento": "indice_hacinamiento"}, "dwellings")
    return with_share(counted, "dwellings", ["comuna"])


def _household_winners_located(job: CensusJob) -> DataFrame:
    return resolve_territory(job.household_winners(), job.territories)


def internet_access_by_region(job: CensusJob) -> DataFrame:
    """Households (one row per key) with fixed, mobile or any internet, per region."""
    hh = _household_winners_located(job)
    fixed = F.col("p15d_serv_internet_fija") == 1
    mobile = F.col("p15e_serv_internet_movil") == 1
    anyi = F.coalesce(fixed, F.lit(False)) | F.coalesce(mobile, F.lit(False))
    agg = hh.groupBy(F.col("ubicacion.region").alias("region")).agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.when(fixed, 1)).alias("fixed"),
        F.count(F.when(mobile, 1)).alias("mobile"),
        F.count(F.when(anyi, 1)).alias("any_internet"))
    return agg.withColumn("share_any", F.col("any_internet") / F.col("households"))


def heating_fuel_by_region(job: CensusJob) -> DataFrame:
    """Households per region and heating fuel label, with the share within the region."""
    hh = job.enrich(job.household_winners())
    counted = count_by(hh, {"region": F.col("ubicacion.region"),
                            "p14_comb_calefaccion": "p14_comb_calefaccion"}, "households")
    return with_share(counted, "households", ["region"])


def household_typology_by_region(job: CensusJob) -> DataFrame:
    """Households per region and household type label."""
    hh = job.enrich(job.household_winners())
    return count_by(hh, {"region": F.col("ubicacion.region"),
                         "tipologia_hogar": "tipologia_hogar"}, "households")


def basic_services_by_commune(job: CensusJob) -> DataFrame:
    """Occupied dwellings per commune with piped water, sewer and waste collection."""
    dw = job.dwelling_winners().where(F.col("p3a_estado_ocupacion") == 1)
    dw = resolve_territory(dw, job.territories)
    return dw.groupBy(F.col("ubicacion.comuna").alias("comuna")).agg(
        F.count(F.lit(1)).alias("occupied"),
        F.count(F.when(F.col("p6_fuente_agua") == 1, 1)).alias("water_network"),
        F.count(F.when(F.col("p8_serv_hig").isin(1, 2), 1)).alias("sewer"),
        F.count(F.when(F.col("p10_basura") == 1, 1)).alias("waste_collected"))


def literacy_by_age_band(job: CensusJob) -> DataFrame:
    """Literacy label of persons aged five or more, per age band, with shares."""
    out = job.persons_alone().where(F.col("edad") >= 5)
    counted = count_by(out, {"age_band": age_band(F.col("edad")),
                             "p37_alfabet": "p37_alfabet"}, "persons")
    return with_share(counted, "persons", ["age_band"])


def nationality_by_commune(job: CensusJob) -> DataFrame:
    """Persons per commune and nationality label, with the share within the commune."""
    counted = count_by(job.persons_alone(), {"comuna": F.col("ubicacion.comuna"),
                                           "p27_nacionalidad": "p27_nacionalidad"}, "persons")
    return with_share(counted, "persons", ["comuna"])


def religion_by_region(job: CensusJob) -> DataFrame:
    """Persons aged fifteen or more per region and religion label, with shares."""
    out = job.persons_alone().where(F.col("edad") >= 15)
    counted = count_by(out, {"region": F.col("ubicacion.region"),
                             "p31_religion": "p31_religion"}, "persons")
    return with_share(counted, "persons", ["region"])


def economic_dependency_by_commune(job: CensusJob) -> DataFrame:
    """Dependent and independent persons per commune, with the dependent share."""
    dep_label = job.codebook.label("depend_econ_deficit_hab", "2")
    ind_label = job.codebook.label("depend_econ_deficit_hab", "1")
    c = F.col("depend_econ_deficit_hab")
    agg = job.persons_alone().groupBy(F.col("ubicacion.comuna").alias("comuna")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(c == F.lit(dep_label), 1)).alias("dependent"),
        F.count(F.when(c == F.lit(ind_label), 1)).alias("independent"))
    both = F.col("dependent") + F.col("independent")
    return agg.withColumn("share_dependent",
                          F.when(both > 0, F.col("dependent") / both).cast("double"))


def head_of_household_profile(job: CensusJob) -> DataFrame:
    """Heads of household per sex and age band, with each sex's share of heads."""
    head = job.codebook.label("parentesco", "1")
    out = job.persons_alone().where(F.col("parentesco") == F.lit(head))
    counted = count_by(out, {"sexo": "sexo", "age_band": age_band(F.col("edad"))}, "heads")
    return with_share(counted, "heads", ["sexo"], "share_of_sex")


def largest_dwellings(job: CensusJob, n: int = 100) -> DataFrame:
    """The ``n`` dwellings with most persons in the output, with commune and kind."""
    out = job.flat_output(_counted_persons(job)).where(F.col("has_vivienda"))
    per = out.groupBy("id_vivienda").agg(
        F.sum("persons").alias("persons"),
        F.max(F.col("hogar_vivienda_ubicacion.comuna")).alias("comuna"),
        F.max(F.col("hogar_vivienda_tipo_operativo")).alias("tipo_operativo"))
    ranked = top_n(per, n, [F.col("persons").desc(), F.col("id_vivienda").asc()])
    return ranked.select("rank", "id_vivienda", "persons", "comuna", "tipo_operativo")


def distribution_dashboards(job: CensusJob) -> DataFrame:
    """The dashboard feed: persons by every coded person answer, region and sex.

    One long table (dashboard, region, sexo, answer, persons, share) computed
    in a single pass over the nested result: each output row is exploded into
    one record per dashboard and the records are counted together.
    """
    out = job.flat_output()
    fields = ["tipo_operativo", "parentesco", "p23_est_civil", "p25_lug_nacimiento_rec",
              "p27_nacionalidad", "p31_religion", "p37_alfabet", "depend_econ_deficit_hab"]
    stacked = F.explode(F.array(
        *[F.struct(F.lit(f).alias("dashboard"), F.col(f).cast("string").alias("answer")) for f in fields],
        F.struct(F.lit("age_band").alias("dashboard"), age_band(F.col("edad")).alias("answer")),
        F.struct(F.lit("p2_tipo_vivienda").alias("dashboard"),
                 F.col("hogar_vivienda_p2_tipo_vivienda").alias("answer"))))
    rows = out.select(F.col("ubicacion.region").alias("region"), "sexo", stacked.alias("d"))
    counted = rows.groupBy(F.col("d.dashboard").alias("dashboard"), "region", "sexo",
                           F.col("d.answer").alias("answer")).agg(F.count(F.lit(1)).alias("persons"))
    return with_share(counted, "persons", ["dashboard", "region"])


def occupancy_by_region(job: CensusJob) -> DataFrame:
    """Dwellings per region, occupancy state and kind of enumeration."""
    dwellings = job.enrich(job.dwelling_winners())
    return count_by(dwellings, {"region": F.col("ubicacion.region"), "p3a_estado_ocupacion": "p3a_estado_ocupacion",
                                "tipo_operativo": "tipo_operativo"}, "dwellings")


def persons_per_dwelling_type(job: CensusJob) -> DataFrame:
    """Households and persons per region and type of their dwelling; both NULL where there is no dwelling.

    Persons are counted per household before any join. A person whose
    household is missing has no dwelling, even if the dwelling exists.
    """
    keys = census.HOUSEHOLD_KEY
    households = valid_rows(job.tables.households, keys).select(*keys, F.lit(1).alias("households"), F.lit(0).alias("persons"))
    persons = valid_rows(job.tables.persons, census.PERSON_KEY).select(*keys, F.lit(0), F.lit(1))
    counted = households.union(persons).groupBy(*keys).agg(F.max("households").alias("households"), F.sum("persons").alias("persons"))
    counted = counted.groupBy(F.when(F.col("households") == 1, F.col("id_vivienda")).alias("id_vivienda")).agg(
        F.sum("households").alias("households"), F.sum("persons").alias("persons"))
    dwellings = job.enrich(job.dwelling_winners("p2_tipo_vivienda")).select(
        "id_vivienda", F.col("ubicacion.region").alias("region"), "p2_tipo_vivienda")
    return counted.join(dwellings, "id_vivienda", "left").groupBy("region", "p2_tipo_vivienda").agg(
        F.coalesce(F.sum("households"), F.lit(0)).alias("households"), F.coalesce(F.sum("persons"), F.lit(0)).alias("persons"))


SKETCH_BITS = 14  # distinct counts within about 1 %
PUBLIC_VALUES = ["comuna", "sexo", "edad", "p27_nacionalidad", "p31_religion"]


def _mark_rare(persons: DataFrame, k: int) -> DataFrame:
    """Add ``rare``: whether fewer than ``k`` distinct persons share the row's public values (NULL is a value)."""
    sizes = persons.select(*PUBLIC_VALUES, *census.PERSON_KEY).distinct().groupBy(*PUBLIC_VALUES).count()
    cells = sizes.where(F.col("count") < k).select(*(F.col(c).alias(f"rare_{c}") for c in PUBLIC_VALUES),
                                                   F.lit(True).alias("rare"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in PUBLIC_VALUES))
    return persons.join(cells, same, "left").select(*persons.columns, F.coalesce("rare", F.lit(False)).alias("rare"))


def public_use_persons(job: CensusJob, k: int = 5) -> DataFrame:
    """Persons for publication: at least ``k`` share each combination of place, sex, age, nationality and religion.

    Rows of rarer combinations first lose age, nationality and religion; those
    still rare after that are withheld.
    """
    persons = job.persons_alone().select(*census.PERSON_KEY, F.col("ubicacion.comuna").alias("comuna"),
                                         *PUBLIC_VALUES[1:])
    hidden = {"edad": F.lit(census.SUPPRESSED_AGE).cast("long")}
    for field in ("p27_nacionalidad", "p31_religion"):
        label = job.codebook.label(field, census.SUPPRESSED_CODE)
        hidden[field] = F.lit(census.SUPPRESSED_CODE if label is None else label)
    marked = _mark_rare(persons, k)
    coarse = marked.select(*(F.when(F.col("rare"), hidden[c]).otherwise(F.col(c)).alias(c) if c in hidden else c
                             for c in persons.columns))
    return _mark_rare(coarse, k).where(~F.col("rare")).drop("rare")


LEVELS = ["comuna", "provincia", None, "region", None, None, None, "pais"]  # by the grouping id of a rollup


def commune_summaries(job: CensusJob) -> DataFrame:
    """A small summary of every commune: a sketch of its distinct persons, and how many persons have each age.

    Summaries of several places can be put together, by ``places_from_summaries``
    or later with those of other deliveries, without the persons.
    """
    places = [F.col(f"{census.LOCATION_FIELD}.{c}").alias(c) for c in census.TERRITORY_LEVELS]
    persons = job.persons_alone().select(*places, "edad", F.xxhash64(*census.PERSON_KEY).alias("person"))
    return persons.groupBy(*census.TERRITORY_LEVELS, "edad").agg(
        F.hll_sketch_agg("person", SKETCH_BITS).alias("persons"), F.count("*").alias("n")).groupBy(*census.TERRITORY_LEVELS).agg(
        F.hll_union_agg("persons").alias("persons"), F.map_from_entries(F.collect_list(
            F.when(F.col("edad") >= 0, F.struct("edad", "n")))).alias("ages"))


def places_from_summaries(summaries: DataFrame) -> DataFrame:
    """Approximate distinct ``persons`` and the ``median_age`` of every commune, province, region and the whole country."""
    places = list(census.TERRITORY_LEVELS)
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (F.grouping_id() + 1).cast("int")).alias("level")
    persons = summaries.rollup(*places).agg(level, F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("persons"))
    ages = summaries.select(*places, F.explode("ages").alias("edad", "n")).groupBy(*places, "edad").agg(F.sum("n").alias("n"))
    # One row for each place and age: the median is the first age that half of the place's persons don't exceed.
    ages = reduce(DataFrame.union, (ages.groupBy(*places[:k], "edad").agg(F.sum("n").alias("n")).select(
        F.lit(name).alias("level"), *places[:k], *(F.lit(None).cast("string").alias(c) for c in places[k:]), "edad", "n")
        for k, name in ((3, "comuna"), (2, "provincia"), (1, "region"), (0, "pais"))))
    place = Window.partitionBy("level", *places)
    median = ages.withColumn("until", F.sum("n").over(place.orderBy("edad"))).withColumn("all", F.sum("n").over(place)).where(
        2 * F.col("until") >= F.col("all")).groupBy("level", *places).agg(F.min("edad").alias("median_age"))
    same = reduce(Column.__and__, (persons[c].eqNullSafe(median[c]) for c in ("level", *places)))
    return persons.join(median, same, "left").select(persons["level"], *(persons[c] for c in places), "persons", "median_age")


def _new_in_place(keys: list[str], name: str) -> dict[str, Column]:
    """For the country (``name`` 0) and each level below it, 1 if the row is the first with its ``keys`` in that place."""
    places = list(census.TERRITORY_LEVELS)
    before = F.lag(F.struct(*places)).over(Window.partitionBy(*keys).orderBy(*places))
    same = [before.isNotNull()]
    for place in places:
        same.append(same[-1] & before[place].eqNullSafe(F.col(place)))
    return {f"{name}{k}": F.when(met, 0).otherwise(1) for k, met in enumerate(same)}


def territorial_indicators(job: CensusJob) -> DataFrame:
    """Persons, ages, households and dwellings of every commune, province and region and the whole country.

    Persons are summed per household and place first. A household or dwelling
    with persons in several places counts once in each place that holds them, so
    its rows are marked where it is new; all that is left then is to add up.
    """
    raw = job.tables.persons.withColumn("woman", F.coalesce(F.col("sexo") == 2, F.lit(False)))
    age, places = F.col("edad"), list(census.TERRITORY_LEVELS)
    per_household = job.persons_alone(raw).groupBy(
        *(F.col(f"{census.LOCATION_FIELD}.{c}").alias(c) for c in places), *census.HOUSEHOLD_KEY).agg(
        F.count("*").alias("persons"), F.count_if("woman").alias("women"),
        F.count_if(age.between(0, 14)).alias("aged_0_14"), F.count_if(age >= 65).alias("aged_65_plus"),
        F.sum(F.when(age >= 0, age)).alias("years"), F.count_if(age >= 0).alias("aged"))
    # By dwelling first: its households are then already in one place.
    marked = per_household.withColumns(_new_in_place(census.DWELLING_KEY, "dwellings")).withColumns(
        _new_in_place(census.HOUSEHOLD_KEY, "households"))
    counts = ["persons", "women", "aged_0_14", "aged_65_plus"]
    distinct = [f"{name}{k}" for name in ("households", "dwellings") for k in range(len(places) + 1)]
    communes = marked.groupBy(*places).agg(*(F.sum(c).alias(c) for c in [*counts, "years", "aged", *distinct]))
    # A row that counts nobody, so that the whole country has its row even without any person.
    nobody = communes.sparkSession.range(1).select(*(F.lit(0).cast("long").alias(c) for c in [*counts, *distinct]))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (F.grouping_id() + 1).cast("int"))
    summed = communes.unionByName(nobody, allowMissingColumns=True).rollup(*places).agg(
        level.alias("level"), *(F.sum(c).alias(c) for c in [*counts, *distinct]),
        F.try_divide(F.sum("years"), F.sum("aged")).cast("double").alias("mean_age"))
    depths = {"pais": 0} | {place: k for k, place in enumerate(places, 1)}
    at_level = [F.coalesce(*(F.when(F.col("level") == place, F.col(f"{name}{k}")) for place, k in depths.items())).alias(name)
                for name in ("households", "dwellings")]
    return summed.select("level", *places, *counts, "mean_age", *at_level).where("level = 'pais' or persons > 0")


def household_composition(job: CensusJob) -> DataFrame:
    """One row per household: size, children, older people, and sex and age of its head (smallest person id)."""
    persons = first_per_key(valid_rows(job.tables.persons, census.PERSON_KEY), census.PERSON_KEY).select(
        *census.PERSON_KEY, F.coalesce(F.col("parentesco") == 1, F.lit(False)).alias("is_head"), "sexo", "edad")
    persons = decode_columns(persons, job.codebook, exclude=census.NEVER_DECODED).withColumn(
        "edad", sentinel_to_int(F.col("edad"), job.suppressed_age_label()))
    counts = ["persons", "children", "older", "heads"]
    members = persons.groupBy(*census.HOUSEHOLD_KEY).agg(
        F.count("*").alias("persons"), F.count_if(F.col("edad").between(0, 14)).alias("children"),
        F.count_if(F.col("edad") >= 65).alias("older"), F.count_if("is_head").alias("heads"),
        F.min(F.when(F.col("is_head"), F.struct("id_persona", "sexo", "edad"))).alias("head"))
    households = job.enrich(job.household_winners())
    return households.join(members, census.HOUSEHOLD_KEY, "left").select(
        *census.HOUSEHOLD_KEY, F.col(f"{census.LOCATION_FIELD}.comuna").alias("comuna"), "tipologia_hogar",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.col("head.sexo").alias("head_sexo"), F.col("head.edad").alias("head_edad"))
