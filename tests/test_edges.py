"""Edge cases of the job, each on a few hand-made rows."""

import json

import pytest
from pyspark.sql import functions as F

from hierloom.operators.dictionaries import Codebook
from hierloom.operators.schema import SchemaMismatch, conform_to_schema
from hierloom.plans import quality
from hierloom.plans.denormalize import CensusJob
from hierloom.sources.delimited import scan_csv
from tests.census_rows import BOAT, DWELLINGS, HOUSEHOLDS, MILL, PERSONS, tables


def person(v, h, p, **kw):
    row = dict(PERSONS[0], id_vivienda=v, id_hogar=h, id_persona=p)
    row.update(kw)
    return row


def household(v, h, **kw):
    row = dict(HOUSEHOLDS[0], id_vivienda=v, id_hogar=h)
    row.update(kw)
    return row


def dwelling(v, **kw):
    row = dict(DWELLINGS[0], id_vivienda=v)
    row.update(kw)
    return row


def flat(job):
    return {(r["id_vivienda"], r["id_hogar"], r["id_persona"]): r for r in job.flat_output().collect()}


def test_two_households_under_one_dwelling(spark):
    t = tables(spark, dwellings=[dwelling(1)],
               households=[household(1, 1, p12_tenencia_viv=2), household(1, 2, p12_tenencia_viv=5)],
               persons=[person(1, 1, 1), person(1, 1, 2), person(1, 2, 1), person(1, 2, 2)])
    job = CensusJob(t, hot_share=None)
    rows = flat(job)
    assert len(rows) == 4
    assert rows[(1, 1, 2)]["hogar_p12_tenencia_viv"] == "Prestada por la cooperativa"
    assert rows[(1, 2, 1)]["hogar_p12_tenencia_viv"] == "Comprada en común"
    assert all(r["has_vivienda"] for r in rows.values())
    counts = {r["stage"]: r["elements"] for r in quality.stage_counts(job).collect()}
    assert counts["join_dwelling_household"] == 1


def test_childless_parents_are_rejected_once(spark):
    t = tables(spark, dwellings=[dwelling(1), dwelling(2), dwelling(2)],
               households=[household(1, 1), household(1, 2)], persons=[person(1, 1, 1)])
    job = CensusJob(t, hot_share=None)
    dw = job.dwelling_rejects().collect()
    hh = job.household_rejects().collect()
    assert [(r["id_vivienda"], r["reason"], r["n_records"]) for r in dw] == [(2, "no_child", 2)]
    assert [(r["id_vivienda"], r["id_hogar"], r["reason"]) for r in hh] == [(1, 2, "no_child")]


def test_unknown_or_null_territory_gives_si_at_that_level(spark):
    t = tables(spark, persons=[person(BOAT, 1, 1, comuna=99999), person(BOAT, 1, 2, provincia=None)])
    rows = flat(CensusJob(t, hot_share=None))
    assert rows[(BOAT, 1, 1)]["ubicacion"].asDict() == {
        "region": "Islas Lirio", "provincia": "Bahía Menor", "comuna": "S/I"}
    assert rows[(BOAT, 1, 2)]["ubicacion"]["provincia"] == "S/I"
    assert rows[(BOAT, 1, 2)]["ubicacion"]["comuna"] == "Puerto Añil"


def test_csv_header_is_not_an_entry(spark, tmp_path):
    path = tmp_path / "codebook.csv"
    path.write_text("Campo;Codigo;Descripcion\nsexo;2;Mujer\n", encoding="utf-8")
    rows = scan_csv(spark, str(path), ";", ["campo", "codigo", "descripcion"]).collect()
    assert [tuple(r) for r in rows] == [("sexo", "2", "Mujer")]


def test_null_takes_the_na_label_or_stays_null(spark):
    t = tables(spark, dwellings=[dwelling(BOAT, p2_tipo_vivienda=None)],
               persons=[person(BOAT, 1, 1, sexo=None, p37_alfabet=None)])
    r = flat(CensusJob(t, hot_share=None))[(BOAT, 1, 1)]
    assert r["hogar_vivienda_p2_tipo_vivienda"] == "Sin tipo"
    assert r["sexo"] is None
    assert r["p37_alfabet"] is None  # its NA label is empty


def test_code_without_entry_passes_through_as_text(spark):
    t = tables(spark, dwellings=[dwelling(BOAT, p2_tipo_vivienda=9)])
    r = flat(CensusJob(t, hot_share=None))[(BOAT, 1, 1)]
    assert r["hogar_vivienda_p2_tipo_vivienda"] == "9"


def test_household_without_dwelling_keeps_persons(spark):
    t = tables(spark, dwellings=[], persons=[person(BOAT, 1, 1)])
    r = flat(CensusJob(t, hot_share=None))[(BOAT, 1, 1)]
    assert r["has_hogar"] and not r["has_vivienda"]
    assert r["hogar_vivienda_cant_hog"] is None  # never a struct of defaults


def test_person_without_household_gets_no_dwelling(spark):
    t = tables(spark, households=[], persons=[person(BOAT, 1, 1)])
    r = flat(CensusJob(t, hot_share=None))[(BOAT, 1, 1)]
    assert not r["has_hogar"] and not r["has_vivienda"]


def test_duplicate_parents_never_multiply_children(spark):
    dups = [dwelling(BOAT, p2_tipo_vivienda=4), dwelling(BOAT, p2_tipo_vivienda=None),
            dwelling(BOAT, p2_tipo_vivienda=4)]
    t = tables(spark, dwellings=dups, persons=[person(BOAT, 1, 1)])
    for _ in range(2):
        rows = flat(CensusJob(t, hot_share=None))
        assert len(rows) == 1
        # NULL sorts below any value, so the NULL version wins every time.
        assert rows[(BOAT, 1, 1)]["hogar_vivienda_p2_tipo_vivienda"] == "Sin tipo"


def test_child_with_null_id_is_rejected(spark):
    t = tables(spark, persons=[person(BOAT, 1, None), person(BOAT, 1, 1)])
    job = CensusJob(t, hot_share=None)
    assert list(flat(job)) == [(BOAT, 1, 1)]
    rejects = job.household_rejects().where(F.col("reason") == "null_key").collect()
    assert [(r["id_vivienda"], r["id_persona"], r["n_records"]) for r in rejects] == [(BOAT, None, 1)]


def test_household_count_defaults(spark):
    t = tables(spark, dwellings=[dwelling(1, cant_hog=None), dwelling(2, cant_hog=0), dwelling(3, cant_hog=2)],
               households=[household(1, 1), household(2, 1), household(3, 1)],
               persons=[person(1, 1, 1), person(2, 1, 1), person(3, 1, 1)])
    rows = flat(CensusJob(t, hot_share=None))
    assert [rows[(v, 1, 1)]["hogar_vivienda_cant_hog"] for v in (1, 2, 3)] == [-1, -1, 2]


def test_null_age_stays_null_and_text_age_fails(spark):
    t = tables(spark, persons=[person(BOAT, 1, 1, edad=None)])
    assert flat(CensusJob(t, hot_share=None))[(BOAT, 1, 1)]["edad"] is None
    from hierloom.functions.expressions import sentinel_to_int
    bad = spark.createDataFrame([("abc",)], "edad string")
    with pytest.raises(Exception):
        bad.select(sentinel_to_int(F.col("edad"), "Dato reservado")).collect()


def test_conflicting_dictionary_entries_fail(spark):
    rows = [("sexo", "2", "Mujer"), ("sexo", "2", "Hombre")]
    cb = spark.createDataFrame(rows, "campo string, codigo string, descripcion string")
    with pytest.raises(Exception):
        Codebook.from_rows(cb)
    terr = [("4", "Región", "A"), ("4", "Región", "B")]
    with pytest.raises(Exception):
        CensusJob(tables(spark, territories=terr), hot_share=None).persons_alone()


@pytest.mark.parametrize("max_entries", [1, 1000])
def test_conflict_in_an_unused_field_fails_at_any_size(spark, max_entries):
    rows = [("sexo", "2", "Femenino"), ("unused", "1", "one"), ("unused", "1", "another")]
    cb = spark.createDataFrame(rows, "campo string, codigo string, descripcion string")
    with pytest.raises(ValueError, match="unused"):
        Codebook.from_rows(cb, max_entries=max_entries, exclude_fields=["unused"])


def test_only_the_exact_text_of_a_number_is_its_code(spark):
    from tests.census_rows import CODEBOOK
    odd = [("sexo", "-0", "minus zero"), ("sexo", "12345678901234567890", "beyond any value")]
    job = CensusJob(tables(spark, persons=[person(BOAT, 1, 1, sexo=0)], codebook=CODEBOOK + odd), hot_share=None)
    assert flat(job)[(BOAT, 1, 1)]["sexo"] == "0"


def test_null_shares_of_an_empty_table(spark):
    from hierloom.operators.reports import null_counts
    assert [r["null_share"] for r in null_counts(spark.createDataFrame([], "a int"), "t").collect()] == [None]


def test_identical_repeated_entries_collapse(spark):
    from tests.census_rows import CODEBOOK
    cb = spark.createDataFrame(CODEBOOK + CODEBOOK[:3], "campo string, codigo string, descripcion string")
    assert Codebook.from_rows(cb).entries["tipo_operativo"]["2"] == "Hogar fijo"


def test_rejects_are_valid_json_with_accents(spark):
    t = tables(spark, dwellings=DWELLINGS + [dwelling(9, region=15)], persons=[person(BOAT, 1, None)] + PERSONS)
    job = CensusJob(t, hot_share=None)
    recs = [json.loads(x) for r in job.dwelling_rejects().collect() for x in r["records"]]
    assert recs[0]["ubicacion"]["region"] == "Sierra Honda"


def test_schema_refuses_extra_fields_and_null_required(spark):
    job = CensusJob(tables(spark), hot_share=None)
    with pytest.raises(SchemaMismatch):
        conform_to_schema(job.cleaned().withColumn("extra", F.lit(1)), job.schema_fields)
    nulls = job.cleaned().withColumn("id_persona", F.lit(None).cast("long"))
    with pytest.raises(Exception):
        conform_to_schema(nulls, job.schema_fields).collect()


def test_missing_nullable_field_becomes_null(spark):
    job = CensusJob(tables(spark), hot_share=None)
    out = conform_to_schema(job.cleaned().drop("sexo"), job.schema_fields).collect()
    assert all(r["sexo"] is None for r in out)


def test_subset_run_filters_before_decoding(spark):
    from hierloom.plans.denormalize import subset_tables
    t = tables(spark, persons=PERSONS + [person(BOAT, 1, 7, tipo_operativo=1)])
    rows = CensusJob(subset_tables(t, "tipo_operativo", 1), hot_share=None).flat_output().collect()
    assert [(r["id_persona"], r["tipo_operativo"], r["has_hogar"]) for r in rows] == [
        (7, "Persona en tránsito", False)]


def test_hot_household_split_gives_the_same_rows(spark):
    # One household holds most persons, so it is joined through the broadcast branch.
    persons = [person(BOAT, 1, i) for i in range(1, 40)] + [person(MILL, 1, 1), person(MILL, 2, 1)]
    t = tables(spark, persons=persons)
    split = CensusJob(t, hot_share=0.001).flat_output()
    plain = CensusJob(t, hot_share=None).flat_output()
    assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Union") >= 1


def test_input_partitioning_does_not_change_the_result(spark, small_dir):
    from hierloom.sources.tables import read_census_tables
    t = read_census_tables(spark, small_dir)
    reshuffled = t.with_entities(dwellings=t.dwellings.repartition(7),
                                 households=t.households.repartition(5, "id_hogar"),
                                 persons=t.persons.repartition(11))
    a = CensusJob(t, hot_share=None).flat_output()
    b = CensusJob(reshuffled, hot_share=None).flat_output()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_labels_and_names_are_never_read_as_sql(spark):
    odd = """Río ${spark.app.name} 'x' \\n "y" $${env:HOME} ; -- {0}"""  # made up to break quoting
    t = tables(spark, codebook=[("sexo", "1", odd), ("sexo", "2", "\\")], territories=[("7", "Región", odd)])
    rows = CensusJob(t, hot_share=None).persons_alone().select("sexo", "ubicacion.region").distinct().collect()
    assert {r["sexo"] for r in rows} == {odd, "\\"} and odd in {r["region"] for r in rows}
