"""The census job: three coded tables in, one nested table and two reject sets out.

Steps, in order: read the listed columns; check and gather both dictionaries;
resolve territory codes (from the raw codes) and decode every coded column of
each entity table; keep one row per parent key; nest the dwelling in every
household (first join) and the household in every person (second join);
clean; enforce the declared schema; write the table and the rejects.

Plan shape: each dictionary is broadcast or inlined, so the only exchanges
are those of the two parent de-duplications, which aggregate partially before
shuffling, and one each of households and persons by dwelling for the joins. Hot join keys are split off and joined against a
broadcast of their few parent rows (see ``hierloom.operators.skew``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom import census
from hierloom.operators.clean import clean_parent_record, clean_person_level, clean_record
from hierloom.operators.flatten import flatten_records
from hierloom.operators.decode import Codebook, TerritoryLookup, enrich, enrich_nested
from hierloom.operators.hierarchy import (
    first_per_key, malformed_rows, nest_parent, valid_rows)
from hierloom.operators.schema import conform_to_schema, load_declared_schema
from hierloom.operators.skew import DEFAULT_HOT_SHARE
from hierloom.sources.tables import CensusTables

REJECT_COLUMNS = ["stage", "reason", "id_vivienda", "id_hogar", "id_persona", "n_records", "records"]
STAGE_DWELLING_HOUSEHOLD = "dwelling_household"
STAGE_HOUSEHOLD_PERSON = "household_person"


class CensusJob:
    """Every stage of the census job as a DataFrame over the given tables.

    ``codebook`` defaults to a checked codebook built from ``tables.codebook``;
    pass one built from another source (such as parsed dictionary lines) to
    run the same job with it. Both dictionaries are gathered when a stage
    first needs them. The joins place rows by the keys ``placed_by``, which all
    entity tables share: by dwelling, households that have met their dwelling
    stay where they are when their persons arrive, as do tables stored in
    buckets (see ``hierloom.sinks.buckets``). Without a ``hot_share`` each join
    places rows by all its keys, so that adaptive execution can split them.
    """

    def __init__(self, tables: CensusTables, codebook: Codebook | None = None, territories: TerritoryLookup | None = None,
                 hot_share: float | None = DEFAULT_HOT_SHARE, schema_fields: list[dict] | None = None,
                 placed_by: list[str] | tuple[str, ...] = tuple(census.DWELLING_KEY)) -> None:
        self.tables, self.hot_share, self.placed_by = tables, hot_share, () if hot_share is None else placed_by
        self.schema_fields = load_declared_schema() if schema_fields is None else schema_fields
        if codebook is not None:
            self.codebook = codebook
        if territories is not None:
            self.territories = territories

    @cached_property
    def codebook(self) -> Codebook:
        return Codebook.from_rows(self.tables.codebook)

    @cached_property
    def territories(self) -> TerritoryLookup:
        return TerritoryLookup(self.tables.territories)

    # -- entity steps ---------------------------------------------------
    def enrich(self, df: DataFrame) -> DataFrame:
        return enrich(df, self.codebook, self.territories)

    def enriched_dwellings(self) -> DataFrame:
        return self.enrich(self.tables.dwellings)

    def enriched_households(self) -> DataFrame:
        return self.enrich(self.tables.households)

    def enriched_persons(self) -> DataFrame:
        return self.enrich(self.tables.persons)

    def dwelling_winners(self, last: str = census.DWELLING_COLUMNS[-1]) -> DataFrame:
        """One raw dwelling row per id (fixed total order), before decoding.

        Its columns end with ``last``. Rows are compared column by column, so
        those further on never change the values before them.
        """
        columns = census.DWELLING_COLUMNS[:census.DWELLING_COLUMNS.index(last) + 1]
        return first_per_key(self.tables.dwellings.select(*columns), census.DWELLING_KEY)

    def household_winners(self) -> DataFrame:
        """One raw household row per key with both ids non-NULL, before decoding."""
        return first_per_key(valid_rows(self.tables.households, census.HOUSEHOLD_KEY),
                             census.HOUSEHOLD_KEY)

    # -- joins ----------------------------------------------------------
    # Parents are decoded right after their de-duplication (in the parallel
    # post-shuffle tasks, on one row per key) and nested decoded. The child
    # of each join is shuffled with its raw BIGINT codes and decoded after
    # the join. Each stage then decodes one entity, which keeps every
    # generated method small enough for the JIT compiler.

    def nest_dwelling(self, households: DataFrame | None = None) -> DataFrame:
        """First join: each valid household row with its winning dwelling as ``vivienda``.

        ``households`` (raw rows) defaults to every valid household row,
        repeats kept; the job itself nests the winning row of each key.
        """
        if households is None:
            households = valid_rows(self.tables.households, census.HOUSEHOLD_KEY)
        detect = valid_rows(self.tables.households, census.HOUSEHOLD_KEY).select(*census.DWELLING_KEY)
        dwellings = self.enrich(self.dwelling_winners())
        nested = nest_parent(households, dwellings, census.DWELLING_KEY, census.DWELLING_FIELD,
                             self.hot_share, detect_on=detect, placed_by=self.placed_by)
        return self.enrich(nested)

    def nest_household(self, persons: DataFrame | None = None) -> DataFrame:
        """Second join: each valid person row with its winning household, dwelling inside."""
        raw = valid_rows(self.tables.persons, census.PERSON_KEY) if persons is None else persons
        households = self.nest_dwelling(self.household_winners())
        nested = nest_parent(raw, households, census.HOUSEHOLD_KEY, census.HOUSEHOLD_FIELD,
                             self.hot_share, detect_on=raw.select(*census.HOUSEHOLD_KEY), placed_by=self.placed_by)
        return self.enrich(nested)

    # -- cleaning and schema ----------------------------------------------
    def suppressed_age_label(self) -> str | None:
        return self.codebook.label("edad", census.SUPPRESSED_CODE)

    def cleaned(self, persons: DataFrame | None = None) -> DataFrame:
        """The cleaned nested persons (``clean_record`` of ``nest_household``).

        Cleaning is per level, so the household and dwelling levels are
        cleaned on the households before the second join, and only the
        person level after it.
        """
        raw = valid_rows(self.tables.persons, census.PERSON_KEY) if persons is None else persons
        households = clean_parent_record(self.nest_dwelling(self.household_winners()))
        nested = nest_parent(raw, households, census.HOUSEHOLD_KEY, census.HOUSEHOLD_FIELD,
                             self.hot_share, detect_on=raw.select(*census.HOUSEHOLD_KEY),
                             keys_in_record=False, placed_by=self.placed_by)
        return clean_person_level(self.enrich(nested), self.suppressed_age_label())

    def output(self, persons: DataFrame | None = None) -> DataFrame:
        """The nested output rows, shaped exactly as the declared schema."""
        return conform_to_schema(self.cleaned(persons), self.schema_fields)

    # Sorting the output moves every row whole. A household takes far fewer
    # bytes in codes than in labels, so it is decoded after the sort.
    def coded_output(self) -> DataFrame:
        """The output rows with their household and dwelling still in raw codes; see ``decode_households``."""
        persons, households = valid_rows(self.tables.persons, census.PERSON_KEY), self.household_winners()
        options = {"hot_share": self.hot_share, "placed_by": self.placed_by}
        households = nest_parent(households, self.dwelling_winners(), census.DWELLING_KEY, census.DWELLING_FIELD,
                                 detect_on=valid_rows(self.tables.households, census.HOUSEHOLD_KEY).select(*census.DWELLING_KEY), **options)
        nested = nest_parent(persons, households, census.HOUSEHOLD_KEY, census.HOUSEHOLD_FIELD,
                             detect_on=persons.select(*census.HOUSEHOLD_KEY), **options)
        return clean_person_level(self.enrich(nested), self.suppressed_age_label())

    def decode_households(self, rows: DataFrame) -> DataFrame:
        """``output`` from the rows of ``coded_output``, in their order."""
        field = census.HOUSEHOLD_FIELD
        packed = rows.select(F.struct(*[c for c in rows.columns if c != field]).alias("__person"), field)
        decoded = enrich_nested(packed, self.codebook, self.territories, [field, f"{field}.{census.DWELLING_FIELD}"])
        return conform_to_schema(clean_record(decoded, None).select("__person.*", field), self.schema_fields)

    def persons_alone(self, persons: DataFrame | None = None) -> DataFrame:
        """Every output person's own cleaned columns, without the household.

        The joins neither add nor drop a person, so reports on these columns
        need no join. ``persons`` (raw rows) may carry further columns.
        """
        persons = valid_rows(self.tables.persons if persons is None else persons, census.PERSON_KEY)
        return clean_person_level(self.enrich(persons), self.suppressed_age_label())

    def flat_output(self, persons: DataFrame | None = None) -> DataFrame:
        """The output rows in the flat view (``flatten_records`` of ``output``)."""
        return flatten_records(self.cleaned(persons))

    # -- rejects ----------------------------------------------------------
    @staticmethod
    def _as_json(df: DataFrame) -> Column:
        return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})

    def _no_child(self, stage: str, parents: DataFrame, children: DataFrame,
                  keys: list[str]) -> DataFrame:
        """Raw ``parents`` that no child refers to; only those are decoded, after the shuffle."""
        orphans = self.enrich(valid_rows(parents, keys).join(children.select(*keys).distinct().hint("merge"), keys, "left_anti").select(*parents.columns))
        records = (orphans.select(*keys, self._as_json(orphans).alias("__r"))
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"),
                                       F.sort_array(F.collect_list("__r")).alias("records")))
        return self._reject_frame(records, stage, "no_child")

    def _null_key(self, stage: str, rows: DataFrame) -> DataFrame:
        records = rows.select(*[c for c in ("id_vivienda", "id_hogar", "id_persona") if c in rows.columns],
                              F.lit(1).cast("long").alias("n_records"),
                              F.array(self._as_json(rows)).alias("records"))
        return self._reject_frame(records, stage, "null_key")

    @staticmethod
    def _reject_frame(df: DataFrame, stage: str, reason: str) -> DataFrame:
        cols = []
        for c in REJECT_COLUMNS:
            if c == "stage":
                cols.append(F.lit(stage).alias(c))
            elif c == "reason":
                cols.append(F.lit(reason).alias(c))
            elif c in df.columns:
                cols.append(F.col(c).cast("array<string>" if c == "records" else "long").alias(c))
            else:
                cols.append(F.lit(None).cast("long").alias(c))
        return df.select(*cols)

    def dwelling_rejects(self, households: DataFrame | None = None) -> DataFrame:
        """First join: dwellings no valid household refers to, and households with a NULL id."""
        households = self.tables.households if households is None else households
        children = valid_rows(households, census.HOUSEHOLD_KEY)
        no_child = self._no_child(STAGE_DWELLING_HOUSEHOLD, self.tables.dwellings,
                                  children, census.DWELLING_KEY)
        null_key = self._null_key(STAGE_DWELLING_HOUSEHOLD,
                                  self.enrich(malformed_rows(households, census.HOUSEHOLD_KEY)))
        return no_child.unionByName(null_key)

    def household_rejects(self, persons: DataFrame | None = None) -> DataFrame:
        """Second join: household keys no valid person refers to, and persons with a NULL id."""
        persons = self.tables.persons if persons is None else persons
        children = valid_rows(persons, census.PERSON_KEY)
        no_child = self._no_child(STAGE_HOUSEHOLD_PERSON, self.tables.households, children, census.HOUSEHOLD_KEY)
        null_key = self._null_key(STAGE_HOUSEHOLD_PERSON,
                                  self.enrich(malformed_rows(persons, census.PERSON_KEY)))
        return no_child.unionByName(null_key)

    def rejects(self) -> DataFrame:
        return self.dwelling_rejects().unionByName(self.household_rejects())

    def _record_per_row(self, stage: str, reason: str, rows: DataFrame) -> DataFrame:
        ids = [F.col(c) if c in rows.columns else F.lit(None).cast("long").alias(c) for c in census.PERSON_KEY]
        return rows.select(F.lit(stage).alias("stage"), F.lit(reason).alias("reason"), *ids,
                           self._as_json(rows).alias("record"))

    def reject_records(self) -> dict[str, DataFrame]:
        """Each stage's rejects with one row per rejected raw row, decoded as JSON in ``record``.

        A household that no person refers to carries its dwelling. Nothing is
        gathered per key, so a key stored any number of times is no burden.
        """
        t = self.tables
        households = valid_rows(t.households, census.HOUSEHOLD_KEY)
        persons = valid_rows(t.persons, census.PERSON_KEY)
        empty_dwellings = t.dwellings.join(
            households.select(*census.DWELLING_KEY).distinct(), census.DWELLING_KEY, "left_anti").select(*t.dwellings.columns)
        empty_households = households.join(
            persons.select(*census.HOUSEHOLD_KEY).distinct(), census.HOUSEHOLD_KEY, "left_anti").select(*households.columns)
        found = [
            (STAGE_DWELLING_HOUSEHOLD, "no_child", self.enrich(empty_dwellings)),
            (STAGE_DWELLING_HOUSEHOLD, "null_key", self.enrich(malformed_rows(t.households, census.HOUSEHOLD_KEY))),
            (STAGE_HOUSEHOLD_PERSON, "no_child", self.nest_dwelling(empty_households)),
            (STAGE_HOUSEHOLD_PERSON, "null_key", self.enrich(malformed_rows(t.persons, census.PERSON_KEY)))]
        stages = {}
        for stage, reason, rows in found:
            records = self._record_per_row(stage, reason, rows)
            stages[stage] = stages[stage].unionByName(records) if stage in stages else records
        return stages


def filter_by_code(df: DataFrame, column: str, code) -> DataFrame:
    """Rows whose raw ``column`` equals ``code``; NULL never matches. Use before decoding,
    so the filter reaches the Parquet scan."""
    return df.where(F.col(column) == F.lit(code))


def subset_tables(tables: CensusTables, column: str = "tipo_operativo", code=1) -> CensusTables:
    """The three entity tables filtered on one raw code; dictionaries unchanged."""
    return tables.with_entities(
        dwellings=filter_by_code(tables.dwellings, column, code),
        households=filter_by_code(tables.households, column, code),
        persons=filter_by_code(tables.persons, column, code))


def first_household_tables(tables: CensusTables) -> CensusTables:
    """``tables`` with only the household of the smallest id in each dwelling; households with a NULL id stay."""
    valid = valid_rows(tables.households, census.HOUSEHOLD_KEY)
    first = valid.groupBy(*census.DWELLING_KEY).agg(F.min("id_hogar").alias("id_hogar"))
    kept = valid.join(first, census.HOUSEHOLD_KEY, "left_semi").select(*valid.columns)
    return tables.with_entities(households=kept.unionByName(malformed_rows(tables.households, census.HOUSEHOLD_KEY)))


def run_denormalize(job: CensusJob, location: str) -> str:
    """Run the whole job and replace the table at ``location``; returns the version.

    The output rows and both reject sets are written under one new version,
    which is committed last, so readers see either the previous run or this
    one, never a mix or a partial write. The run's counts are stored with the
    commit. They are taken from the inputs and the written files, so work
    repeated after a failure counts once.
    """
    from hierloom.sinks.writers import commit_version, new_version, write_rejects, write_table
    spark, tables = job.tables.persons.sparkSession, job.tables
    version = new_version()
    write_table(job.output(), location, version, commit=False)
    rejects = write_rejects({STAGE_DWELLING_HOUSEHOLD: job.dwelling_rejects(),
                             STAGE_HOUSEHOLD_PERSON: job.household_rejects()}, location, version)
    counts = {f"{name}_read": getattr(tables, name).count() for name in census.TABLE_COLUMNS}
    counts["table_written"] = spark.read.parquet(f"{location}/data/{version}").count()
    for stage, path in rejects.items():
        found = spark.read.schema("n_records long").json(path)
        counts[f"rejects_{stage}"] = found.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    commit_version(spark, location, version, counts)
    return version
