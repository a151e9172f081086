"""Plan shape: no Python in the job, dictionaries broadcast, filters and columns pushed to scans."""

from hierloom.operators.skew import heavy_keys
from hierloom.plans import quality, queries
from hierloom.plans.denormalize import CensusJob, subset_tables
from hierloom.sources.tables import read_census_tables
from tests.census_rows import BOAT, PERSONS, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_runs_without_python(spark, small_dir):
    job = CensusJob(read_census_tables(spark, small_dir), hot_share=None)
    plan = _plan(job.output())
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "BroadcastExchange" in plan


def test_subset_filter_reaches_the_scans(spark, small_dir):
    tables = subset_tables(read_census_tables(spark, small_dir), "tipo_operativo", 1)
    plan = _plan(CensusJob(tables, hot_share=None).output())
    assert plan.count("PushedFilters: [IsNotNull(tipo_operativo), EqualTo(tipo_operativo,1)") >= 3


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    from hierloom.plans import quality
    job = CensusJob(read_census_tables(spark, small_dir), hot_share=None)
    plan = _plan(quality.suppression_by_region(job))
    scan = [line for line in plan.splitlines() if "persons.parquet" in line][0]
    assert "p23_est_civil" not in scan and "edad" in scan


def test_no_task_merges_the_key_sketches_of_all_others(spark, small_dir):
    persons = read_census_tables(spark, small_dir).persons
    found = heavy_keys(persons, ["id_vivienda", "id_hogar"], 0.05)
    assert "SinglePartition" not in _plan(found) and _plan(found).count("Exchange hashpartitioning(") == 3
    assert len(found.collect()) == 1


def test_queries_open_only_the_tables_they_use(spark, small_dir, tmp_path):
    (tmp_path / "persons.parquet").symlink_to(f"{small_dir}/persons.parquet")
    assert queries.heavy_household_keys(spark, str(tmp_path)).count() and queries.duplicate_person_keys(spark, str(tmp_path)).count()


def test_households_stay_with_their_dwelling_when_persons_arrive(spark, small_dir):
    job = queries.census_job(spark, small_dir, hot_share=2.0)  # no key has twice the rows there are
    # One shuffle for each of both parents' repeats, then households and persons by dwelling.
    assert _plan(job.nest_household()).count("Exchange hashpartitioning") == 4


def test_rejects_read_their_parents_once(spark, small_dir):
    plan = _plan(queries.census_job(spark, small_dir).dwelling_rejects())
    assert plan.count("FileScan parquet") == 3  # dwellings, households with and without ids


def test_lists_of_persons_are_cut_and_expanded(spark, small_dir):
    persons = queries.scan_persons(spark, small_dir)
    found = queries.ungroup_persons(spark, small_dir, size=7)
    assert found.exceptAll(persons).isEmpty() and persons.exceptAll(found).isEmpty()


def test_households_decoded_after_a_sort_equal_the_output(spark, small_dir):
    job = queries.census_job(spark, small_dir)
    coded = job.coded_output()
    assert coded.schema["hogar"].dataType["tipo_operativo"].dataType.typeName() == "long"
    found, expected = job.decode_households(coded.orderBy("sexo")), job.output()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_person_rows_are_counted_after_their_shuffle(spark):
    """A task that reads many rows keeps none of them; copies and versions of a key are still told apart."""
    persons = [*PERSONS, PERSONS[0], {**PERSONS[0], "edad": None}, {**PERSONS[0], "id_persona": None}]
    found = quality.duplicate_person_keys(CensusJob(tables(spark, persons=persons)))
    assert [tuple(r) for r in found.collect()] == [(BOAT, 1, 1, 3, 2)]
    assert "Aggregate" not in _plan(found).split("== Initial Plan ==")[0].split("Exchange")[-1]
