"""Data checks of the census inputs and of the job's bookkeeping.

Counts per key are aggregated partially before every shuffle, so a key
stored millions of times costs one row per task, and joins run on
pre-aggregated counts rather than on raw rows wherever the check allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom import census
from hierloom.operators.decode import resolve_territory
from hierloom.operators.hierarchy import (
    childless_parents, first_per_key, keys_valid, malformed_rows, valid_rows)
from hierloom.operators.reports import null_counts, top_n, value_counts
from hierloom.operators.skew import left_join_split_hot
from hierloom.plans.denormalize import (
    STAGE_DWELLING_HOUSEHOLD, STAGE_HOUSEHOLD_PERSON, CensusJob)
from hierloom.sources.delimited import strip_format_and_ws


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _entities(job: CensusJob) -> dict[str, DataFrame]:
    t = job.tables
    return {"dwellings": t.dwellings, "households": t.households, "persons": t.persons}


def stage_counts(job: CensusJob) -> DataFrame:
    """Elements entering each stage: rows for row-wise stages, distinct keys for joins."""
    t = job.tables
    vh = valid_rows(t.households, census.HOUSEHOLD_KEY)
    vp = valid_rows(t.persons, census.PERSON_KEY)
    j1 = t.dwellings.select("id_vivienda").unionByName(vh.select("id_vivienda")).distinct()
    # One table of keys, since a task holds every table that it removes repeats from.
    j2 = vh.select(*census.HOUSEHOLD_KEY).unionByName(vp.select(*census.HOUSEHOLD_KEY)).distinct()

    def n(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("elements")).select(
            F.lit(stage).alias("stage"), "elements")
    return _union([n("enrich_dwellings", t.dwellings), n("enrich_households", t.households),
                   n("enrich_persons", t.persons), n("join_dwelling_household", j1),
                   n("join_household_person", j2), n("clean", vp)])


def distinct_keys_approx(job: CensusJob, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct keys of both joins and of persons."""
    t = job.tables
    vh = valid_rows(t.households, census.HOUSEHOLD_KEY)
    vp = valid_rows(t.persons, census.PERSON_KEY)
    v = F.col("id_vivienda")
    vhk = F.struct(*census.HOUSEHOLD_KEY)

    def est(stage: str, df: DataFrame, key) -> DataFrame:
        return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("keys_estimate")) \
            .select(F.lit(stage).alias("stage"), "keys_estimate")
    j1 = t.dwellings.select(v).unionByName(vh.select(v))
    j2 = vh.select(vhk.alias("k")).unionByName(vp.select(vhk.alias("k")))
    return _union([est("join_dwelling_household", j1, v),
                   est("join_household_person", j2, F.col("k")),
                   est("persons", vp, F.struct(*census.PERSON_KEY))])


def hot_keys(job: CensusJob, n: int = 20) -> DataFrame:
    """Heaviest keys of both joins, ranked by child rows (ties by smaller ids)."""
    t = job.tables
    vh = valid_rows(t.households, census.HOUSEHOLD_KEY)
    vp = valid_rows(t.persons, census.PERSON_KEY)
    j1 = vh.groupBy("id_vivienda").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("id_hogar", F.lit(None).cast("long"))
    j2 = vp.groupBy(*census.HOUSEHOLD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("id_vivienda").asc(), F.col("id_hogar").asc()]
    cols = ["join_name", "rank", "id_vivienda", "id_hogar", "rows"]
    return (top_n(j1, n, order).withColumn("join_name", F.lit("dwelling_household")).select(*cols)
            .unionByName(top_n(j2, n, order).withColumn("join_name", F.lit("household_person"))
                         .select(*cols)))


def declared_vs_enumerated_persons(job: CensusJob) -> DataFrame:
    """Dwellings whose declared persons differ from the persons enumerated under them."""
    t = job.tables
    per_household = valid_rows(t.persons, census.PERSON_KEY).groupBy(*census.HOUSEHOLD_KEY) \
        .agg(F.count(F.lit(1)).alias("n"))
    household_keys = valid_rows(t.households, census.HOUSEHOLD_KEY).select(
        *census.HOUSEHOLD_KEY).distinct()
    matched = per_household.join(household_keys, census.HOUSEHOLD_KEY, "left_semi")
    per_dwelling = matched.groupBy("id_vivienda").agg(F.sum("n").alias("enumerated"))
    declared = job.dwelling_winners().select("id_vivienda", F.col("cant_per").alias("declared"))
    out = declared.join(per_dwelling, "id_vivienda", "left").select(
        "id_vivienda", "declared", F.coalesce(F.col("enumerated"), F.lit(0)).cast("long").alias("enumerated"))
    return out.where(F.col("declared").isNotNull() & (F.col("declared") != F.col("enumerated")))


def declared_vs_enumerated_households(job: CensusJob) -> DataFrame:
    """Dwellings whose declared households (NULL read as 0) differ from the keys found."""
    t = job.tables
    found = valid_rows(t.households, census.HOUSEHOLD_KEY).select(*census.HOUSEHOLD_KEY).distinct() \
        .groupBy("id_vivienda").agg(F.count(F.lit(1)).alias("enumerated"))
    declared = job.dwelling_winners().select(
        "id_vivienda", F.coalesce(F.col("cant_hog"), F.lit(0)).cast("long").alias("declared"))
    out = declared.join(found, "id_vivienda", "left").select(
        "id_vivienda", "declared", F.coalesce(F.col("enumerated"), F.lit(0)).cast("long").alias("enumerated"))
    return out.where(F.col("declared") != F.col("enumerated"))


def territory_mismatch(job: CensusJob) -> DataFrame:
    """Person rows whose raw commune differs from their winning household's (NULL-safe)."""
    persons = valid_rows(job.tables.persons, census.PERSON_KEY)
    households = job.household_winners().select(
        *census.HOUSEHOLD_KEY, F.col("comuna").alias("household_comuna"),
        F.lit(True).alias("__has"))
    joined = left_join_split_hot(persons, households, census.HOUSEHOLD_KEY, job.hot_share,
                                 detect_on=persons.select(*census.HOUSEHOLD_KEY))
    return joined.where(F.col("__has") & ~F.col("comuna").eqNullSafe(F.col("household_comuna"))) \
        .select(*census.PERSON_KEY, F.col("comuna").alias("person_comuna"), "household_comuna")


def reject_summary(job: CensusJob) -> DataFrame:
    """Rejects per stage, reason and region name of the rejected record."""
    t = job.tables
    vh = valid_rows(t.households, census.HOUSEHOLD_KEY)
    vp = valid_rows(t.persons, census.PERSON_KEY)
    dw = resolve_territory(job.dwelling_winners(), job.territories)
    hw = resolve_territory(job.household_winners(), job.territories)
    no_dw = childless_parents(t.dwellings, vh, census.DWELLING_KEY).join(dw, "id_vivienda")
    no_hh = childless_parents(vh, vp, census.HOUSEHOLD_KEY).join(hw, census.HOUSEHOLD_KEY)
    null_h = resolve_territory(malformed_rows(t.households, census.HOUSEHOLD_KEY), job.territories)
    null_p = resolve_territory(malformed_rows(t.persons, census.PERSON_KEY), job.territories)

    def tag(df: DataFrame, stage: str, reason: str) -> DataFrame:
        return df.select(F.lit(stage).alias("stage"), F.lit(reason).alias("reason"),
                         F.col("ubicacion.region").alias("region"))
    rows = _union([tag(no_dw, STAGE_DWELLING_HOUSEHOLD, "no_child"),
                   tag(null_h, STAGE_DWELLING_HOUSEHOLD, "null_key"),
                   tag(no_hh, STAGE_HOUSEHOLD_PERSON, "no_child"),
                   tag(null_p, STAGE_HOUSEHOLD_PERSON, "null_key")])
    return rows.groupBy("stage", "reason", "region").agg(F.count(F.lit(1)).alias("rejects"))


def _coded_columns(job: CensusJob, df: DataFrame) -> list[str]:
    return [c for c in df.columns if c in job.codebook.fields]


def unknown_codes(job: CensusJob) -> DataFrame:
    """Raw codes with no codebook entry for their column, per table, with row counts."""
    entries = job.codebook.frame.select("campo", "codigo")
    frames = []
    for name, df in _entities(job).items():
        counts = value_counts(df, _coded_columns(job, df))
        missing = counts.join(entries, ["campo", "codigo"], "left_anti")
        frames.append(missing.select(F.lit(name).alias("table_name"), "campo", "codigo", "rows"))
    return _union(frames)


def codebook_coverage(job: CensusJob) -> DataFrame:
    """Uses of every codebook entry across the entity tables ('NA' counts NULLs)."""
    counts = _union([value_counts(df, _coded_columns(job, df), census.NULL_CODE)
                     for df in _entities(job).values()])
    totals = counts.groupBy("campo", "codigo").agg(F.sum("rows").alias("uses"))
    entries = job.codebook.frame.select("campo", "codigo")
    return entries.join(totals, ["campo", "codigo"], "left").select(
        "campo", "codigo", F.coalesce(F.col("uses"), F.lit(0)).cast("long").alias("uses"))


def null_rates(job: CensusJob) -> DataFrame:
    """NULLs per table and column of the raw entity tables."""
    return _union([null_counts(df, name) for name, df in _entities(job).items()])


def duplicate_parents(job: CensusJob) -> DataFrame:
    """Parent keys stored more than once, with rows and distinct versions."""
    t = job.tables

    def dups(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct(F.struct(*df.columns)).alias("versions"))
        out = agg.where(F.col("rows") > 1)
        if "id_hogar" not in keys:
            out = out.withColumn("id_hogar", F.lit(None).cast("long"))
        return out.select(F.lit(name).alias("table_name"), "id_vivienda", "id_hogar", "rows", "versions")
    return dups(t.dwellings, census.DWELLING_KEY, "dwellings").unionByName(
        dups(valid_rows(t.households, census.HOUSEHOLD_KEY), census.HOUSEHOLD_KEY, "households"))


def duplicate_person_keys(job: CensusJob) -> DataFrame:
    """Person keys stored more than once, with rows and distinct versions.

    Nearly all rows differ, so counting them where they are read would only
    fill the memory of the tasks that read much. They are shuffled first.
    """
    p = valid_rows(job.tables.persons, census.PERSON_KEY)
    versions = p.repartition(*census.PERSON_KEY).groupBy(*p.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return versions.groupBy(*census.PERSON_KEY).agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("versions")).where(F.col("rows") > 1)


def suppression_by_region(job: CensusJob) -> DataFrame:
    """Answers suppressed for anonymity (-66) per region: age, nationality, religion."""
    p = resolve_territory(job.tables.persons, job.territories)
    code = int(census.SUPPRESSED_CODE)
    return p.groupBy(F.col("ubicacion.region").alias("region")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("edad") == code, 1)).alias("age_suppressed"),
        F.count(F.when(F.col("p27_nacionalidad") == code, 1)).alias("nationality_suppressed"),
        F.count(F.when(F.col("p31_religion") == code, 1)).alias("religion_suppressed"))


def person_reconciliation(job: CensusJob) -> DataFrame:
    """One row: every person row is output or rejected once, with match outcomes.

    Persons are first counted per household key, so the joins that decide
    the outcome run on one row per key.
    """
    t = job.tables
    p = t.persons
    valid = keys_valid(census.PERSON_KEY)
    per_key = p.where(valid).groupBy(*census.HOUSEHOLD_KEY).agg(F.count(F.lit(1)).alias("n"))
    hh = valid_rows(t.households, census.HOUSEHOLD_KEY).select(*census.HOUSEHOLD_KEY).distinct()
    dw = t.dwellings.select("id_vivienda").distinct().withColumn("__dw", F.lit(True))
    hh = hh.join(dw, "id_vivienda", "left").withColumn("__hh", F.lit(True))
    matched = per_key.join(hh, census.HOUSEHOLD_KEY, "left").select(
        "n", "__hh", "__dw", F.lit(True).alias("__ok"))
    rejected = p.where(~valid).agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.lit(None).cast("boolean").alias("__hh"), F.lit(None).cast("boolean").alias("__dw"),
        F.lit(False).alias("__ok"))
    ok = F.col("__ok")
    both = matched.unionByName(rejected).agg(
        F.sum("n").alias("persons_in"),
        F.sum(F.when(ok, F.col("n"))).alias("output_rows"),
        F.sum(F.when(~ok, F.col("n"))).alias("rejected"),
        F.sum(F.when(ok & F.col("__hh"), F.col("n"))).alias("with_household"),
        F.sum(F.when(ok & F.col("__hh").isNull(), F.col("n"))).alias("without_household"),
        F.sum(F.when(ok & F.col("__hh") & F.col("__dw").isNull(), F.col("n"))).alias("without_dwelling"))
    return both.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "persons_in", "output_rows", "rejected", "with_household", "without_household", "without_dwelling")])


def parent_key_reconciliation(job: CensusJob) -> DataFrame:
    """Per join, parent keys split into those matched by a child and those rejected."""
    t = job.tables
    vh = valid_rows(t.households, census.HOUSEHOLD_KEY)
    vp = valid_rows(t.persons, census.PERSON_KEY)

    def split(name: str, parents: DataFrame, children: DataFrame, keys: list[str]) -> DataFrame:
        pk = parents.where(keys_valid(keys)).select(*keys).distinct()
        ck = children.select(*keys).distinct().withColumn("__m", F.lit(True))
        agg = pk.join(ck, keys, "left").agg(F.count(F.lit(1)).alias("parent_keys"),
                                            F.count(F.col("__m")).alias("matched"))
        return agg.select(F.lit(name).alias("join_name"), "parent_keys", "matched",
                          (F.col("parent_keys") - F.col("matched")).alias("rejected"))
    return split(STAGE_DWELLING_HOUSEHOLD, t.dwellings, vh, census.DWELLING_KEY).unionByName(
        split(STAGE_HOUSEHOLD_PERSON, vh, vp, census.HOUSEHOLD_KEY))


def codebook_lint(codebook: DataFrame, entity_columns: list[str]) -> DataFrame:
    """Codebook problems per (campo, codigo): conflict, repeated, empty_label,
    range, untrimmed (white space or format characters) and unused_field."""
    cb = codebook.select("campo", "codigo", "descripcion")
    per_key = cb.groupBy("campo", "codigo").agg(F.count_distinct("descripcion").alias("labels"))
    per_row = cb.groupBy("campo", "codigo", "descripcion").agg(F.count(F.lit(1)).alias("copies"))
    issues = [
        per_key.where(F.col("labels") > 1).select("campo", "codigo", F.lit("conflict").alias("issue")),
        per_row.where(F.col("copies") > 1).select("campo", "codigo", F.lit("repeated").alias("issue")),
        cb.where(F.col("descripcion") == "").select("campo", "codigo", F.lit("empty_label").alias("issue")),
        cb.where(F.col("codigo").rlike(r"^[0-9]+:[0-9]+$")).select(
            "campo", "codigo", F.lit("range").alias("issue")),
        cb.where((strip_format_and_ws(F.col("codigo")) != F.col("codigo"))
                 | (strip_format_and_ws(F.col("campo")) != F.col("campo"))).select(
            "campo", "codigo", F.lit("untrimmed").alias("issue")),
        cb.where(~F.col("campo").isin(entity_columns)).select(
            "campo", "codigo", F.lit("unused_field").alias("issue")),
    ]
    return _union(issues).distinct()


def territory_lint(territories: DataFrame) -> DataFrame:
    """Territory codes present at several levels, and (code, level) pairs stored twice."""
    t = territories.select("codigo", "division")
    levels = t.groupBy("codigo").agg(F.count_distinct("division").alias("levels"))
    multi = levels.where(F.col("levels") > 1).select(
        "codigo", F.lit(None).cast("string").alias("division"), F.lit("multi_level").alias("issue"), "levels")
    repeated = (t.groupBy("codigo", "division").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1).join(levels, "codigo")
                .select("codigo", "division", F.lit("repeated").alias("issue"), "levels"))
    return multi.unionByName(repeated)


def consistency_violations(job: CensusJob) -> DataFrame:
    """Rules that dwellings, households and persons break together, one row per rule and unit.

    ``heads``: an ordinary household with persons has not exactly one head.
    ``single_person``: a household classed as one person has not exactly one.
    ``unoccupied``: persons live in a dwelling recorded as unoccupied.
    ``territory``: a commune lies outside its province, or a province outside
    its region, by their codes. Rows with a NULL id of their own are left out.
    """
    keys = {"dwellings": census.DWELLING_KEY, "households": census.HOUSEHOLD_KEY, "persons": census.PERSON_KEY}
    rows = {name: valid_rows(df, keys[name]) for name, df in _entities(job).items()}

    def broken(rule: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), *(
            F.col(c) if c in df.columns else F.lit(None).cast("long").alias(c) for c in census.PERSON_KEY))

    heads = rows["persons"].groupBy(*census.PERSON_KEY).agg(
        F.coalesce(F.bool_or(F.col("parentesco") == 1), F.lit(False)).alias("head"))
    members = heads.groupBy(*census.HOUSEHOLD_KEY).agg(F.count("*").alias("persons"), F.count_if("head").alias("heads"))
    households = first_per_key(rows["households"], census.HOUSEHOLD_KEY).select(
        *census.HOUSEHOLD_KEY, "tipo_operativo", "tipologia_hogar").join(members, census.HOUSEHOLD_KEY, "left")
    unoccupied = first_per_key(rows["dwellings"], census.DWELLING_KEY).where("p3a_estado_ocupacion = 2")
    lived_in = rows["persons"].select(*census.DWELLING_KEY).distinct()
    outside = (F.floor(F.col("comuna") / 100) != F.col("provincia")) | (F.floor(F.col("provincia") / 10) != F.col("region"))
    return _union([
        broken("heads", households.where("tipo_operativo = 2 and heads <> 1").select(*census.HOUSEHOLD_KEY)),
        broken("single_person", households.where("tipologia_hogar = 1 and coalesce(persons, 0) <> 1").select(
            *census.HOUSEHOLD_KEY)),
        broken("unoccupied", unoccupied.join(lived_in, census.DWELLING_KEY, "left_semi").select(*census.DWELLING_KEY)),
        *(broken("territory", df.where(outside).select(*keys[name]).distinct()) for name, df in rows.items())])
