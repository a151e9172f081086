"""Readers: Parquet tables, delimited files and raw dictionary lines."""

from hierloom.sources.tables import CensusTables, read_census_tables, scan_parquet
from hierloom.sources.delimited import parse_codebook_lines, parse_territory_lines, scan_csv

__all__ = ["CensusTables", "read_census_tables", "scan_parquet", "scan_csv",
           "parse_codebook_lines", "parse_territory_lines"]
