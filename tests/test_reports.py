"""Reports with results worked out by hand from the rows in census_rows."""

import json

import pytest

from hierloom.operators.dictionaries import codebook_changes
from hierloom.plans import quality, reports
from hierloom.plans.denormalize import CensusJob, first_household_tables, run_denormalize
from hierloom.plans.quarantine import ValidCodes, quarantine
from hierloom.session import fresh_location
from hierloom.sinks import writers
from hierloom.sources.tables import with_csv_dictionaries
from tests.census_rows import BOAT, DWELLINGS, HOUSEHOLDS, MILL, PERSONS, tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_occupancy_counts_each_dwelling_once(spark):
    job = CensusJob(tables(spark, dwellings=[*DWELLINGS, DWELLINGS[0], dict(id_vivienda=3, tipo_operativo=3)]))
    assert rows(reports.occupancy_by_region(job)) == rows(spark.createDataFrame(
        [("Islas Lirio", "En uso", "Hogar fijo", 1), ("Sierra Honda", "En uso", "Hogar fijo", 1), ("S/I", None, "Albergue", 1)],
        "a string, b string, c string, d long"))


def test_persons_without_a_household_have_no_dwelling_type(spark):
    lost = dict(PERSONS[0], id_hogar=9)
    found = reports.persons_per_dwelling_type(CensusJob(tables(spark, persons=[*PERSONS, PERSONS[0], lost])))
    assert {tuple(r) for r in found.collect()} == {
        ("Islas Lirio", "Casa flotante", 2, 4), ("Sierra Honda", "Molino habitado", 1, 1), (None, None, 0, 1)}


class JoinedRows(CensusJob):
    """Remembers the rows that a report joins with their households."""

    def flat_output(self, persons=None):
        self.joined = persons
        return super().flat_output(persons)


@pytest.mark.parametrize("report, expected", [
    (reports.household_size_distribution, {("Islas Lirio", 3, 1), ("Islas Lirio", 1, 1), ("Sierra Honda", 1, 1)}),
    (reports.largest_dwellings, {(1, BOAT, 4, "Puerto Añil", "Hogar fijo"), (2, MILL, 1, "Tres Molinos", "Hogar fijo")})])
def test_persons_are_counted_before_they_meet_their_household(spark, report, expected):
    lost = dict(PERSONS[0], id_hogar=9)
    job = JoinedRows(tables(spark, persons=[*PERSONS, PERSONS[0], lost]))
    assert {tuple(r) for r in report(job).collect()} == expected
    assert job.joined.count() == len(HOUSEHOLDS) + 1  # one row for each household key, not for each person


def test_dwelling_types_are_counted_without_a_join_of_persons(spark, capsys):
    reports.persons_per_dwelling_type(CensusJob(tables(spark))).explain()
    assert "FullOuter" not in capsys.readouterr().out


def test_population_pyramid(spark):
    found = reports.population_pyramid(CensusJob(tables(spark))).collect()
    assert {(r["region"], r["sexo"], r["persons"]) for r in found} == {
        ("Islas Lirio", "Femenino", 1), ("Islas Lirio", "Masculino", 1), ("Sierra Honda", "Femenino", 1)}
    assert sum(r["persons"] for r in found) == len(PERSONS)


def test_codebook_changes(spark):
    schema = "campo string, codigo string, descripcion string"
    old = spark.createDataFrame([("a", "1", "x"), ("a", "1", "x"), ("a", "2", ""), ("b", "NA", "gone")], schema)
    new = spark.createDataFrame([("a", "1", "x"), ("a", "1", "y"), ("a", "2", ""), ("c", "0:9", "new"), ("c", "0:9", "new")], schema)
    assert rows(codebook_changes(old, new)) == [
        ("a", "1", "relabelled", "x", "y"), ("b", "NA", "removed", "gone", None), ("c", "0:9", "added", None, "new")]


def test_rare_persons_are_masked_or_withheld(spark):
    person = dict(PERSONS[0], comuna=7205, edad=30, p31_religion=4)
    alike = [dict(person, id_persona=i) for i in range(2)]
    close = [dict(person, id_persona=i, edad=i) for i in (50, 51)]  # alike once their ages are hidden
    alone = dict(person, id_persona=9, comuna=15301)
    found = rows(reports.public_use_persons(CensusJob(tables(spark, persons=[*alike, *close, alone, alone])), k=2).select(
        "id_persona", "edad", "p31_religion"))
    assert found == [(0, 30, "Ninguna"), (1, 30, "Ninguna"), (50, -1, "-66"), (51, -1, "-66")]


def test_indicators_of_every_level(spark):
    found = {(r["level"], r["region"]): tuple(r)[4:] for r in reports.territorial_indicators(
        CensusJob(tables(spark, persons=[*PERSONS, PERSONS[0]]))).collect()}
    boat, mill = (4, 2, 1, 2, (71 + 71 + 3 + 40) / 4, 2, 1), (1, 1, 0, 0, None, 1, 1)
    assert found == {("pais", None): (5, 3, 1, 2, 46.25, 3, 2)} | {
        (level, place): values for level in ("region", "provincia", "comuna")
        for place, values in (("Islas Lirio", boat), ("Sierra Honda", mill))}


def test_household_composition(spark):
    empty = dict(HOUSEHOLDS[0], id_hogar=3)
    found = reports.household_composition(CensusJob(tables(
        spark, households=[*HOUSEHOLDS, HOUSEHOLDS[0], empty], persons=[*PERSONS, dict(PERSONS[0], edad=72)])))
    assert {tuple(r)[:2]: tuple(r)[4:] for r in found.collect()} == {
        (BOAT, 1): (2, 1, 1, 1, "Femenino", 71), (BOAT, 2): (1, 0, 0, 1, "Masculino", 40),
        (BOAT, 3): (0, 0, 0, 0, None, None), (MILL, 1): (1, 0, 0, 1, "Femenino", -1)}


def test_consistency_violations(spark):
    job = CensusJob(tables(
        spark, dwellings=[dict(DWELLINGS[0], p3a_estado_ocupacion=2), dict(DWELLINGS[1], comuna=7205)],
        households=[*HOUSEHOLDS[:2], dict(HOUSEHOLDS[2], tipologia_hogar=1), dict(HOUSEHOLDS[0], id_hogar=4, tipologia_hogar=1)],
        persons=[*PERSONS, dict(PERSONS[1], id_persona=3, parentesco=1), dict(PERSONS[3], region=None, provincia=72, comuna=7205)]))
    assert rows(quality.consistency_violations(job)) == rows(spark.createDataFrame([
        ("heads", BOAT, 1, None), ("single_person", BOAT, 4, None), ("unoccupied", BOAT, None, None),
        ("territory", MILL, None, None)], "rule string, a long, b long, c long"))


def test_one_reject_record_for_each_row(spark):
    empty, nobody = dict(HOUSEHOLDS[0], id_hogar=9), dict(PERSONS[0], id_hogar=None)
    job = CensusJob(tables(spark, dwellings=[*DWELLINGS, dict(id_vivienda=5, tipo_operativo=3)],
                           households=[*HOUSEHOLDS, empty, empty], persons=[*PERSONS, nobody]))
    found = job.reject_records()
    [dwelling] = found["dwelling_household"].collect()
    assert tuple(dwelling)[1:5] == ("no_child", 5, None, None) and json.loads(dwelling["record"])["tipo_operativo"] == "Albergue"
    records = found["household_person"].collect()
    assert sorted(r["reason"] for r in records) == ["no_child", "no_child", "null_key"]
    assert {json.loads(r["record"])["vivienda"]["p2_tipo_vivienda"] for r in records if r["reason"] == "no_child"} == {"Casa flotante"}

    location = fresh_location(spark, "counts")
    counts = dict(map(tuple, writers.read_counts(spark, location, run_denormalize(job, location)).collect()))
    assert counts == {"dwellings_read": 3, "households_read": 5, "persons_read": 5, "table_written": 4,
                      "rejects_dwelling_household": 1, "rejects_household_person": 3}


def test_only_the_first_household_takes_part(spark):
    job = CensusJob(first_household_tables(tables(spark)))
    assert {(r["id_vivienda"], r["id_hogar"]): r["hogar"] is not None for r in job.output().collect()} == {
        (BOAT, 1): True, (BOAT, 2): False, (MILL, 1): True}
    assert job.rejects().count() == 0


def test_dictionaries_from_delimited_text(spark, tmp_path):
    codes, places = tmp_path / "codes.csv", tmp_path / "places.csv"
    codes.write_text('campo;codigo;descripcion\nsexo;1; él \nsexo;2;"a;""b""\nc"\np37_alfabet;NA;\n', encoding="utf-8")
    places.write_text('codigo,division,territorio\n7,Región,"Lirio, islas"\n', encoding="utf-8")
    read = with_csv_dictionaries(tables(spark), str(codes), str(places))
    assert {tuple(r) for r in read.codebook.collect()} == {
        ("sexo", "1", " él "), ("sexo", "2", 'a;"b"\nc'), ("p37_alfabet", "NA", "")}
    assert [tuple(r) for r in read.territories.collect()] == [("7", "Región", "Lirio, islas")]
    assert CensusJob(read).output().count() == len(PERSONS)


def test_a_country_without_persons_has_its_row(spark):
    found = reports.territorial_indicators(CensusJob(tables(spark, persons=[]), hot_share=None)).collect()
    assert [tuple(r) for r in found] == [("pais", None, None, None, 0, 0, 0, 0, None, 0, 0)]


def test_households_in_several_places_count_once_in_each(spark):
    """A household whose persons live in two regions is one of each region and one of the country."""
    moved = dict(PERSONS[0], id_persona=8, **{c: PERSONS[3][c] for c in ("region", "provincia", "comuna")})
    job = CensusJob(tables(spark, persons=[*PERSONS, moved, dict(moved, id_persona=9)]))
    report = reports.territorial_indicators(job)
    assert {(r["level"], r["region"]): (r["households"], r["dwellings"]) for r in report.collect()} == {("pais", None): (3, 2)} | {
        (level, place): found for level in ("region", "provincia", "comuna")
        for place, found in (("Islas Lirio", (2, 1)), ("Sierra Honda", (2, 2)))}
    # Rows are not multiplied to count households and dwellings apart at every level.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1


def test_stage_counts_gather_household_keys_once(spark):
    counts = quality.stage_counts(CensusJob(tables(spark)))
    assert {r["stage"]: r["elements"] for r in counts.collect()}["join_household_person"] == 3
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [id_vivienda") == 2


def test_a_valid_delivery_leaves_an_empty_quarantine(spark):
    known, location = tables(spark), fresh_location(spark, "valid_delivery")
    codes = ValidCodes(spark.createDataFrame([], "campo string, codigo string"), known.territories)
    assert quarantine(known, codes, location)["persons"].count() == 0
    # Each part is written by itself, so the invalid part is there to be read even without rows.
    parts = {part: spark.read.parquet(f"{location}/persons/valid={part}").count() for part in ("true", "false")}
    assert parts == {"true": len(PERSONS), "false": 0}
