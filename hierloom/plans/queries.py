"""Named queries: each reads the census tables under a folder and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``dwellings``, ``households``, ``persons``, ``codebook``, ``territories`` and
``dictionary_lines`` as Parquet. Queries that write (tables, JSON Lines,
rejects, streams) write to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.

Nested results are returned in their flat view: each field inside ``hogar``
becomes ``hogar_<field>`` (``hogar_vivienda_<field>`` one level down), with
``has_hogar`` / ``has_vivienda`` flags; the ``ubicacion`` structs stay structs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom import census
from hierloom.functions.expressions import cast_nested_int, composite_key as key_text, fill_falsy_int
from hierloom.functions.expressions import sentinel_to_int as to_int
from hierloom.operators import decode, dictionaries, hierarchy
from hierloom.operators.flatten import flatten_records
from hierloom.operators.schema import load_declared_schema, to_struct_type
from hierloom.operators.skew import heavy_keys
from hierloom.plans import quality, reports
from hierloom.plans.denormalize import (
    STAGE_DWELLING_HOUSEHOLD, STAGE_HOUSEHOLD_PERSON, CensusJob, filter_by_code, first_household_tables,
    run_denormalize, subset_tables)
from hierloom.plans.quarantine import ValidCodes, quarantine
from hierloom.session import fresh_location
from hierloom.sinks import writers
from hierloom.sinks.buckets import read_buckets, store_in_buckets
from hierloom.sources import delimited
from hierloom.sources.tables import CensusTables, read_census_tables, scan_parquet, table_path


def census_job(spark: SparkSession, base_dir: str, **options) -> CensusJob:
    return CensusJob(read_census_tables(spark, base_dir), **options)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(base_dir, "dictionary_lines"), ["archivo", "linea", "texto"])


# -- sources ---------------------------------------------------------------

def scan_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen listed columns of persons, as stored."""
    return read_census_tables(spark, base_dir).persons


def filter_persons_by_code(spark: SparkSession, base_dir: str, code: int = 1) -> DataFrame:
    """Persons whose raw tipo_operativo equals ``code`` (street count by default)."""
    return filter_by_code(read_census_tables(spark, base_dir).persons, "tipo_operativo", code)


def household_key_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each household row keyed by 'id_vivienda|id_hogar' text, NULL as 'None'."""
    h = read_census_tables(spark, base_dir).households
    return h.select("id_vivienda", "id_hogar", key_text("id_vivienda", "id_hogar").alias("key_text"))


def parse_codebook_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries parsed from the raw lines of the extended ';'-separated codebook file."""
    return delimited.parse_codebook_lines(_lines(spark, base_dir), census.EXTENDED_CODEBOOK_FILE)


def parse_territory_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and name parsed from the raw lines of the ','-separated territories file."""
    return delimited.parse_territory_lines(_lines(spark, base_dir), census.SPECIFIC_TERRITORIES_FILE)


# -- dictionaries and decoding ----------------------------------------------

def build_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked codebook lookup (campo, codigo) -> descripcion."""
    return dictionaries.build_codebook(read_census_tables(spark, base_dir).codebook)


def build_territory_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked territory lookup (division, codigo) -> territorio."""
    return dictionaries.build_territory_lookup(read_census_tables(spark, base_dir).territories)


def decode_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons with every coded column replaced by its label."""
    job = census_job(spark, base_dir)
    return decode.decode_columns(job.tables.persons, job.codebook)


def resolve_person_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons' ids and raw territory codes with the names struct ``ubicacion``."""
    job = census_job(spark, base_dir)
    p = job.tables.persons.select(*census.PERSON_KEY, *census.TERRITORY_COLUMNS)
    return decode.resolve_territory(p, job.territories)


def resolve_dwelling_territory_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwellings' territory names looked up by code alone (most detailed level wins)."""
    job = census_job(spark, base_dir)
    d = decode.resolve_by_code(job.tables.dwellings, job.territories)
    return d.select("id_vivienda", "region_nombre", "provincia_nombre", "comuna_nombre")


def enrich_dwellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dwelling row decoded, with its territory struct."""
    return census_job(spark, base_dir).enriched_dwellings()


def enrich_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every household row decoded, with its territory struct."""
    return census_job(spark, base_dir).enriched_households()


def enrich_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person row decoded, with its territory struct."""
    return census_job(spark, base_dir).enriched_persons()


# -- cleaning ----------------------------------------------------------------

def age_as_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded age back to BIGINT: the suppression label becomes -1."""
    job = census_job(spark, base_dir)
    decoded = decode.decode_columns(job.tables.persons.select(*census.PERSON_KEY, "edad"), job.codebook)
    return decoded.select(*census.PERSON_KEY, to_int(F.col("edad"), job.suppressed_age_label()).alias("edad"))


def household_count_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared households per dwelling with -1 for NULL, empty or zero."""
    d = read_census_tables(spark, base_dir).dwellings
    return d.select("id_vivienda", fill_falsy_int(F.col("cant_hog")).alias("cant_hog"))


def person_count_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared persons per dwelling as BIGINT, no default."""
    d = read_census_tables(spark, base_dir).dwellings
    return d.select("id_vivienda", cast_nested_int(F.col("cant_per")).alias("cant_per"))


def drop_nested_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested persons without raw territory codes and repeated ids (flat view)."""
    flat = flatten_records(census_job(spark, base_dir).nest_household())
    h, d = census.HOUSEHOLD_FIELD, f"{census.HOUSEHOLD_FIELD}_{census.DWELLING_FIELD}"
    dropped = (set(census.DROP_FROM_PERSON) | {f"{h}_{f}" for f in census.DROP_FROM_HOUSEHOLD}
               | {f"{d}_{f}" for f in census.DROP_FROM_DWELLING})
    return flat.select(*[c for c in flat.columns if c not in dropped])


def clean_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned nested persons (flat view)."""
    return census_job(spark, base_dir).flat_output()


def conform_to_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned persons shaped by the declared schema (flat view)."""
    return flatten_records(census_job(spark, base_dir).output())


# -- hierarchy -----------------------------------------------------------------

def first_dwelling_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning raw dwelling row of each id."""
    return census_job(spark, base_dir).dwelling_winners()


def cogroup_dwellings_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwelling and household row counts per dwelling id found in either table."""
    t = read_census_tables(spark, base_dir)
    return hierarchy.cogroup_counts(t.dwellings, t.households, census.DWELLING_KEY,
                                    "n_dwellings", "n_households")


def nest_dwelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid household row with its winning dwelling nested (flat view)."""
    return flatten_records(census_job(spark, base_dir).nest_dwelling())


def nest_household(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid person row with household and dwelling nested (flat view)."""
    return flatten_records(census_job(spark, base_dir).nest_household())


def childless_dwellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwelling ids that no valid household refers to, with their row counts."""
    t = read_census_tables(spark, base_dir)
    vh = hierarchy.valid_rows(t.households, census.HOUSEHOLD_KEY)
    return hierarchy.childless_parents(t.dwellings, vh, census.DWELLING_KEY)


def childless_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household keys that no valid person refers to, with row counts and dwelling flag."""
    t = read_census_tables(spark, base_dir)
    vp = hierarchy.valid_rows(t.persons, census.PERSON_KEY)
    out = hierarchy.childless_parents(t.households, vp, census.HOUSEHOLD_KEY)
    dw = t.dwellings.select("id_vivienda").distinct().withColumn("has_dwelling", F.lit(True))
    return out.join(dw, "id_vivienda", "left").select(
        *census.HOUSEHOLD_KEY, "n_rows", F.coalesce(F.col("has_dwelling"), F.lit(False)).alias("has_dwelling"))


def malformed_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household and person rows that cannot be joined because an id is NULL."""
    t = read_census_tables(spark, base_dir)
    h = hierarchy.malformed_rows(t.households, census.HOUSEHOLD_KEY).select(
        F.lit("households").alias("source"), "id_vivienda", "id_hogar",
        F.lit(None).cast("long").alias("id_persona"))
    p = hierarchy.malformed_rows(t.persons, census.PERSON_KEY).select(
        F.lit("persons").alias("source"), *census.PERSON_KEY)
    return h.unionByName(p)


def route_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person row routed to 'ok' or 'reject' by the validity of its ids."""
    p = read_census_tables(spark, base_dir).persons.select(*census.PERSON_KEY)
    return hierarchy.split_ok_reject(p, census.PERSON_KEY)


def first_household_per_dwelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """One household per dwelling (smallest id), with the count of those dropped."""
    t = read_census_tables(spark, base_dir)
    return hierarchy.first_child_per_parent(t.households, census.DWELLING_KEY, "id_hogar",
                                            t.dwellings, flag="has_dwelling")


def group_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows collected into sorted lists per household key."""
    p = read_census_tables(spark, base_dir).persons
    return hierarchy.group_rows(p, census.HOUSEHOLD_KEY, prefix="persons_")


def group_persons_in_chunks(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    """Person rows collected into sorted lists of at most ``size``, numbered within their household key."""
    p = read_census_tables(spark, base_dir).persons
    return hierarchy.group_rows_in_chunks(p, census.HOUSEHOLD_KEY, size, prefix="persons_")


def ungroup_persons(spark: SparkSession, base_dir: str, size: int = 100_000) -> DataFrame:
    """The grouped person lists expanded back into one row per member.

    A household's list is cut where ``size`` rows of the table end, so no list is
    longer than that, however many persons a household has.
    """
    p = read_census_tables(spark, base_dir).persons
    members = [c for c in p.columns if c not in census.HOUSEHOLD_KEY]
    placed = p.withColumn("part", F.floor(F.monotonically_increasing_id() / size))
    grouped = hierarchy.group_rows(placed, [*census.HOUSEHOLD_KEY, "part"], prefix="persons_", hot_share=None)
    out = hierarchy.ungroup_rows(grouped, census.HOUSEHOLD_KEY, members, prefix="persons_")
    return out.select(*p.columns)


# -- whole jobs -----------------------------------------------------------------

def denormalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job; writes table and rejects, returns the table read back (flat view)."""
    return denormalize_tables(read_census_tables(spark, base_dir))


def denormalize_tables(tables: CensusTables) -> DataFrame:
    """The whole job on ``tables``, whatever they were read from."""
    spark = tables.persons.sparkSession
    location = fresh_location(spark, "denormalize")
    run_denormalize(CensusJob(tables), location)
    return flatten_records(writers.read_table(spark, location))


def denormalize_first_household(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job with only one household per dwelling, that of the smallest id, in the joins."""
    return denormalize_tables(first_household_tables(read_census_tables(spark, base_dir)))


def denormalize_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole job and return what it read, wrote and rejected, as stored with its output."""
    location = fresh_location(spark, "denormalize_counts")
    version = run_denormalize(census_job(spark, base_dir), location)
    return writers.read_counts(spark, location, version)


def denormalize_subset(spark: SparkSession, base_dir: str, code: int = 1) -> DataFrame:
    """The job on one kind of enumeration, written as JSON Lines and read back."""
    tables = subset_tables(read_census_tables(spark, base_dir), "tipo_operativo", code)
    job = CensusJob(tables)
    location = fresh_location(spark, "denormalize_subset")
    version = writers.new_version()
    writers.write_jsonl(job.output(), f"{location}/data/{version}", "gzip")
    writers.write_rejects({STAGE_DWELLING_HOUSEHOLD: job.dwelling_rejects(),
                           STAGE_HOUSEHOLD_PERSON: job.household_rejects()}, location, version)
    writers.commit_version(spark, location, version)
    return flatten_records(writers.read_jsonl(spark, f"{location}/data/{version}", job.schema_fields))


def parsed_codebook(spark: SparkSession, base_dir: str) -> dictionaries.Codebook:
    """The extended codebook parsed from raw lines, checked, counts and ids never decoded."""
    entries = parse_codebook_lines(spark, base_dir).select("campo", "codigo", "descripcion")
    return dictionaries.Codebook.from_rows(entries, exclude_fields=census.NEVER_DECODED)


def denormalize_with_parsed_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job with the codebook parsed from the raw extended codebook lines."""
    tables = read_census_tables(spark, base_dir)
    job = CensusJob(tables, codebook=parsed_codebook(spark, base_dir))
    location = fresh_location(spark, "denormalize_parsed")
    run_denormalize(job, location)
    return flatten_records(writers.read_table(spark, location))


def nest_household_from_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """``nest_household`` over tables stored in buckets by dwelling, whose joins need no shuffle (flat view)."""
    tables, name = read_census_tables(spark, base_dir), f"census_{uuid.uuid4().hex}"
    store_in_buckets(tables, name, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return flatten_records(CensusJob(read_buckets(spark, name, tables)).nest_household())


def quarantine_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of a delivery with a missing id, an unknown place or a code that the codebooks don't know."""
    tables = read_census_tables(spark, base_dir)
    entries = tables.codebook.select("campo", "codigo").union(parse_codebook_lines(spark, base_dir).select("campo", "codigo"))
    aside = quarantine(tables, ValidCodes(entries, tables.territories), fresh_location(spark, "quarantine"))
    return reduce(DataFrame.union, (
        rows.select(F.lit(name).alias("table_name"), *(F.col(c) if c in rows.columns else F.lit(None).cast("long").alias(c)
                                                      for c in census.PERSON_KEY), "invalid_columns") for name, rows in aside.items()))


def territorial_summaries_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct persons and median age of every place, from one stored summary for each commune."""
    return reports.places_from_summaries(writers.stored(reports.commune_summaries(census_job(spark, base_dir)), "commune-summaries"))


# -- sinks --------------------------------------------------------------------

def write_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's rows written as a snapshot table, twice, and read back once."""
    job = census_job(spark, base_dir)
    location = fresh_location(spark, "write_table")
    out = job.output()
    writers.write_table(out, location)
    writers.write_table(writers.read_table(spark, location), location)
    return flatten_records(writers.read_table(spark, location))


def write_clustered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's rows laid out by sexo, edad, p23_est_civil and read back."""
    job = census_job(spark, base_dir)
    location = fresh_location(spark, "write_clustered")
    rows = writers.stored(job.coded_output(), "coded")
    writers.write_clustered(rows, location, census.CLUSTER_COLUMNS, census.PERSON_KEY, finish=job.decode_households)
    return flatten_records(writers.read_table(spark, location))


def write_by_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's rows laid out so that a filter on sexo, edad or p23_est_civil alone skips files, read back."""
    job = census_job(spark, base_dir)
    location = fresh_location(spark, "write_by_curve")
    rows = writers.stored(job.coded_output(), "coded")
    writers.write_by_curve(rows, location, census.CLUSTER_COLUMNS, census.PERSON_KEY, finish=job.decode_households)
    return flatten_records(writers.read_table(spark, location))


def write_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's rows written as compressed JSON Lines and read back with the declared schema."""
    job = census_job(spark, base_dir)
    path = fresh_location(spark, "write_jsonl")
    writers.write_jsonl(job.output(), path, "gzip")
    return flatten_records(writers.read_jsonl(spark, path, job.schema_fields))


REJECT_SCHEMA = ("stage string, reason string, id_vivienda bigint, id_hogar bigint, "
                 "id_persona bigint, n_records bigint, records array<string>")


def write_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both joins' rejects written as JSON Lines, one folder per stage, read back."""
    job = census_job(spark, base_dir)
    location = fresh_location(spark, "write_rejects")
    paths = writers.write_rejects({STAGE_DWELLING_HOUSEHOLD: job.dwelling_rejects(),
                                   STAGE_HOUSEHOLD_PERSON: job.household_rejects()},
                                  location, writers.new_version())
    return spark.read.schema(REJECT_SCHEMA).option("mode", "FAILFAST").json(list(paths.values()))


def reject_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected row, decoded, written as a JSON line to its stage's folder and read back."""
    paths = writers.write_rejects(census_job(spark, base_dir).reject_records(),
                                  fresh_location(spark, "reject_records"), writers.new_version())
    schema = "stage string, reason string, id_vivienda bigint, id_hogar bigint, id_persona bigint, record string"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(list(paths.values()))


# -- reports and checks (see hierloom.plans.reports and hierloom.plans.quality) ----

def _job_query(fn, **kwargs):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(census_job(spark, base_dir), **kwargs)
    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


population_by_region_sex_dwelling_type = _job_query(reports.population_by_region_sex_dwelling_type)
population_pyramid = _job_query(reports.population_pyramid)
sex_by_region = _job_query(reports.sex_by_region)
household_size_distribution = _job_query(reports.household_size_distribution)
overcrowding_by_commune = _job_query(reports.overcrowding_by_commune)
internet_access_by_region = _job_query(reports.internet_access_by_region)
heating_fuel_by_region = _job_query(reports.heating_fuel_by_region)
household_typology_by_region = _job_query(reports.household_typology_by_region)
basic_services_by_commune = _job_query(reports.basic_services_by_commune)
literacy_by_age_band = _job_query(reports.literacy_by_age_band)
nationality_by_commune = _job_query(reports.nationality_by_commune)
religion_by_region = _job_query(reports.religion_by_region)
economic_dependency_by_commune = _job_query(reports.economic_dependency_by_commune)
head_of_household_profile = _job_query(reports.head_of_household_profile)
largest_dwellings = _job_query(reports.largest_dwellings)
distribution_dashboards = _job_query(reports.distribution_dashboards)

public_use_persons = _job_query(reports.public_use_persons)
territorial_indicators = _job_query(reports.territorial_indicators)
household_composition = _job_query(reports.household_composition)

stage_counts = _job_query(quality.stage_counts)
consistency_violations = _job_query(quality.consistency_violations)
distinct_keys_approx = _job_query(quality.distinct_keys_approx)
hot_keys = _job_query(quality.hot_keys)
declared_vs_enumerated_persons = _job_query(quality.declared_vs_enumerated_persons)
declared_vs_enumerated_households = _job_query(quality.declared_vs_enumerated_households)
territory_mismatch = _job_query(quality.territory_mismatch)
reject_summary = _job_query(quality.reject_summary)
unknown_codes = _job_query(quality.unknown_codes)
codebook_coverage = _job_query(quality.codebook_coverage)
null_rates = _job_query(quality.null_rates)
duplicate_parents = _job_query(quality.duplicate_parents)
duplicate_person_keys = _job_query(quality.duplicate_person_keys)
suppression_by_region = _job_query(quality.suppression_by_region)
person_reconciliation = _job_query(quality.person_reconciliation)
parent_key_reconciliation = _job_query(quality.parent_key_reconciliation)


def codebook_lint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the codebook table that break or weaken decoding."""
    t = read_census_tables(spark, base_dir)
    columns = sorted(set(census.DWELLING_COLUMNS) | set(census.HOUSEHOLD_COLUMNS) | set(census.PERSON_COLUMNS))
    return quality.codebook_lint(t.codebook, columns)


def territory_lint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory codes at several levels, and (code, level) pairs stored twice."""
    return quality.territory_lint(read_census_tables(spark, base_dir).territories)


def heavy_household_keys(spark: SparkSession, base_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Household keys holding about ``min_share`` or more of the valid persons (one pass)."""
    p = hierarchy.valid_rows(read_census_tables(spark, base_dir).persons, census.PERSON_KEY)
    return heavy_keys(p, census.HOUSEHOLD_KEY, min_share)


def age_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age per region (suppressed excluded)."""
    out = census_job(spark, base_dir).persons_alone().where(F.col("edad") >= 0)
    q = F.percentile_approx(F.col("edad"), [0.5, 0.9], accuracy)
    agg = out.groupBy(F.col("ubicacion.region").alias("region")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("region", "n", F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"))


def distinct_persons_by_commune_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per commune name (repeated rows count once)."""
    out = census_job(spark, base_dir).persons_alone()
    return out.groupBy(F.col("ubicacion.comuna").alias("comuna")).agg(
        F.approx_count_distinct(F.struct(*census.PERSON_KEY), rsd).cast("double").alias("persons_estimate"))


# -- streams -------------------------------------------------------------------


def occupancy_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.occupancy_by_region(census_job(spark, base_dir))


def persons_per_dwelling_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.persons_per_dwelling_type(census_job(spark, base_dir))


def codebook_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries in which the extended codebook lines differ from the codebook in use."""
    old = scan_parquet(spark, table_path(base_dir, "codebook"), ["campo", "codigo", "descripcion"])
    return dictionaries.codebook_changes(old, parse_codebook_lines(spark, base_dir))
