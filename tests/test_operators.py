"""Operators checked against brute force or exact round trips on small built rows."""

import json
import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hierloom.operators.hierarchy import group_rows, group_rows_in_chunks, ungroup_rows
from hierloom.operators.names import resolve_names
from hierloom.operators.schema import SchemaMismatch, read_snapshots
from hierloom.operators.skew import heavy_keys, left_join_split_hot
from hierloom.sinks import writers
from hierloom.sources.delimited import parse_codebook_lines, parse_territory_lines
from hierloom.sources.tables import read_census_tables
from tests.census_rows import tables
from tests.compare import spark_rows


def test_split_hot_join_equals_plain_join(spark):
    # One hot key holds most rows; odd rows include a child with no parent.
    child = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (3, 0), (9, 9)], "k long, x long")
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    split = left_join_split_hot(child, parent, ["k"], hot_share=0.05)
    plain = child.join(parent, ["k"], "left")
    assert Counter(map(tuple, split.select("k", "x", "name").collect())) == \
        Counter(map(tuple, plain.select("k", "x", "name").collect()))
    assert "BroadcastHashJoin" in split._jdf.queryExecution().executedPlan().toString()


def test_heavy_keys_within_bounds(spark):
    rows = [(1, 1)] * 500 + [(2, 1)] * 60 + [(2, 2)] * 3 + [(i, 1) for i in range(10, 450)]
    df = spark.createDataFrame(rows, "a long, b long")
    n = len(rows)
    exact = Counter(rows)
    found = {(r["a"], r["b"]): r["share_estimate"] for r in heavy_keys(df, ["a", "b"], 0.05).collect()}
    for key, count in exact.items():
        if count / n >= 0.05:
            assert key in found and abs(found[key] - count / n) <= 0.05 * count / n
        if count / n < 0.025:
            assert key not in found


def test_group_and_ungroup_round_trip(spark):
    rows = [(1, 1, 3, None), (1, 1, 2, 5), (1, 1, 2, 5), (None, 1, 1, 1), (1, None, 7, 0)]
    df = spark.createDataFrame(rows, "v long, h long, p long, x long")
    grouped = group_rows(df, ["v", "h"], prefix="m_")
    g = {(r["v"], r["h"]): r for r in grouped.collect()}
    assert g[(1, 1)]["n_rows"] == 3 and g[(1, 1)]["m_p"] == [2, 2, 3] and g[(1, 1)]["m_x"] == [5, 5, None]
    back = ungroup_rows(grouped, ["v", "h"], ["p", "x"], prefix="m_")
    assert Counter(map(tuple, back.select("v", "h", "p", "x").collect())) == Counter(rows)


def _lines(spark, name, texts):
    rows = [(name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "archivo string, linea long, texto string")


def test_parse_codebook_lines(spark):
    # Made-up dictionary lines with a byte-order mark, carriage returns, a
    # zero-width space, a blank line, an empty label and a ';' inside a label.
    texts = ["\ufeffCampo;Codigo;Descripcion\r", "sexo;1;Hombre\r", "parentesco;3\u200b;Compañera de barca\r",
             "  \r", "p37_alfabet;NA;\r", "p14;4;Pellets; incluye casos\r", "zona; 2 ;Zona rural  "]
    out = [tuple(r) for r in parse_codebook_lines(_lines(spark, "a.csv", texts), "a.csv").orderBy("linea").collect()]
    assert out == [(2, "sexo", "1", "Hombre"), (3, "parentesco", "3", "Compañera de barca"),
                   (5, "p37_alfabet", "NA", ""), (6, "p14", "4", "Pellets; incluye casos"),
                   (7, "zona", "2", "Zona rural")]


def test_parse_territory_lines(spark):
    # Made-up territory lines with quoting, a doubled quote and a padded code.
    texts = ["Codigo,Nombre\r", "900,Valle\r", '903,"Alto, Bajo"\r', ' 904 ,"Dice ""hola"""\r', "\r"]
    out = [tuple(r) for r in parse_territory_lines(_lines(spark, "t.csv", texts), "t.csv").orderBy("linea").collect()]
    assert out == [(2, "900", "Valle"), (3, "903", "Alto, Bajo"), (4, "904", 'Dice "hola"')]


def test_snapshot_table_keeps_one_copy(spark, tmp_path):
    location = str(tmp_path / "table")
    df = spark.createDataFrame([(1, "á"), (2, "b")], "id long, name string")
    writers.write_table(df, location)
    writers.write_table(df.where("id = 1"), location)
    # A run that stops before its commit is never visible.
    writers.write_table(df.union(df), location, commit=False)
    assert sorted(map(tuple, writers.read_table(spark, location).collect())) == [(1, "á")]


def test_clustered_files_are_sorted_and_disjoint(spark, tmp_path):
    rows = [(i % 3 if i % 7 else None, i % 50, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long, id long")
    location = str(tmp_path / "clustered")
    version = writers.write_clustered(df, location, ["a", "b"], ["id"], partitions=6)
    folder = f"{location}/data/{version}"
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    ranges = []
    for f in files:
        keys = [(-1 if r["a"] is None else r["a"], r["b"]) for r in spark.read.parquet(f"{folder}/{f}").collect()]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))
    assert writers.read_table(spark, location).count() == 2000


def test_jsonl_lines_are_valid_json_with_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, "Aysén", None)], "id long, name string, other string")
    path = str(tmp_path / "out")
    writers.write_jsonl(df, path)
    lines = [line for f in os.listdir(path) if f.endswith(".json")
             for line in open(os.path.join(path, f), encoding="utf-8")]
    assert [json.loads(x) for x in lines] == [{"id": 1, "name": "Aysén", "other": None}]


def test_compressed_jsonl_is_read_like_plain(spark, tmp_path):
    df = spark.createDataFrame([(1, "Aysén", None)], "id long, name string, other string")
    path = str(tmp_path / "out")
    writers.write_jsonl(df, path, "gzip")
    assert any(f.endswith(".json.gz") for f in os.listdir(path))
    assert writers.read_jsonl(spark, path, df.schema).collect() == df.collect()


def test_chunks_hold_the_groups_in_order(spark, odd_dir):
    """Chunks put together again are the groups; the largest household fills many rows."""
    persons = read_census_tables(spark, odd_dir).persons.select("id_vivienda", "id_hogar", "id_persona", "edad")
    chunks = {}
    for r in group_rows_in_chunks(persons, ["id_vivienda", "id_hogar"], 7).collect():
        chunks.setdefault(r[:2], {})[r["chunk"]] = list(zip(r["id_persona"], r["edad"]))
    groups = {r[:2]: list(zip(r["id_persona"], r["edad"])) for r in group_rows(persons, ["id_vivienda", "id_hogar"]).collect()}
    assert {key: [row for k in range(len(found)) for row in found[k]] for key, found in chunks.items()} == groups
    assert all(len(found[k]) == 7 for found in chunks.values() for k in range(len(found) - 1)) and max(map(len, chunks.values())) > 50


def test_written_names_find_the_nearest_place(spark):
    """Against the distance to every place, on names and slips made up for the test."""
    names = ["Aldea Ñuble", "Aldea Nube", "Río", "Rió Azul", "San Tomé", "San Tome", "Él", "Puerto de la Niebla"]
    written = ["aldea nubl", "ALDEA ÑUBE", "rio", "ri", "r", "", None, "san tomee", "puerto la niebla", "puertdelaniebla", "el", "xyz", "x" * 3000]

    def bare(text):
        return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    expected = {}
    for text in written[:-1]:
        near = sorted((distance(bare(text), bare(name)), str(k)) for k, name in enumerate(names)) if text is not None else []
        if near and near[0][0] <= 2:
            expected[text] = near[0][1], near[0][0]
    places = spark.createDataFrame([(str(k), name) for k, name in enumerate(names)], "codigo string, territorio string")
    found = resolve_names(spark.createDataFrame([(t,) for t in written * 2], "written string"), places).collect()
    assert len(found) == len(expected) and {r["written"]: tuple(r)[1:] for r in found} == expected


def test_older_snapshots_are_read_by_name_or_refused(spark):
    fields = [{"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "home", "type": "RECORD", "fields": [
        {"name": "rooms", "type": "INTEGER"}, {"name": "kind", "type": "STRING"}]}]
    current = spark.createDataFrame([(1, (2, "mill"))], "id long, home struct<rooms: long, kind: string>")
    older = spark.createDataFrame([((3,), 5), (None, 6)], "home struct<rooms: int>, id int")
    found = read_snapshots({"current": current, "older": older}, fields)
    assert sorted(map(str, found.collect())) == sorted(map(str, [
        Row(snapshot="current", id=1, home=Row(rooms=2, kind="mill")), Row(snapshot="older", id=5, home=Row(rooms=3, kind=None)),
        Row(snapshot="older", id=6, home=None)]))
    for schema, field in [("id long, home struct<rooms: double>", "home.rooms"), ("id string", "id"), ("home struct<rooms: int>", "id"),
                          ("id long, home struct<rooms: int, roof: int>", "home.roof"), ("id long, home string", "home")]:
        with pytest.raises(SchemaMismatch, match=field):
            read_snapshots({"older": spark.createDataFrame([], schema)}, fields)


def test_a_filter_on_any_column_skips_most_files_of_the_curve(spark, small_dir, tmp_path):
    columns = ["edad", "comuna", "name"]
    rows = read_census_tables(spark, small_dir).persons.withColumn("name", F.sha2(F.col("id_vivienda").cast("string"), 256))
    location = str(tmp_path / "curve")
    version = writers.write_by_curve(rows, location, columns, ["id_vivienda", "id_hogar", "id_persona"], partitions=64)
    written = spark.read.parquet(f"{location}/data/{version}")
    assert written.columns == rows.columns and written.exceptAll(rows).isEmpty() and written.count() == rows.count()
    ends = written.groupBy(F.input_file_name()).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max))).collect()
    for column in columns:
        value = rows.where(f"{column} is not null").agg(F.median(column) if column != "name" else F.lit("80")).first()[0]
        met = sum(r[f"min_{column}"] is not None and r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ends)
        assert met <= len(ends) / 2, (column, met, len(ends))


def test_long_lists_are_put_together_from_sorted_ranges(spark):
    # Invented rows: one key holds most of them, another has no first part; some rows are equal.
    rows = [(1 if k % 4 else None, 1, k * 7 % 90, None if k % 5 else k) for k in range(400)] + [(2, k, k, k) for k in range(40)]
    df = spark.createDataFrame(rows + rows[:50], "v long, h long, p long, x long")
    grouped, whole = (group_rows(df, ["v", "h"], hot_share=share) for share in (0.1, None))
    assert spark_rows(grouped) == spark_rows(whole)
    assert "rangepartitioning" in grouped._jdf.queryExecution().executedPlan().toString()
    chunks = {}
    for r in group_rows_in_chunks(df, ["v", "h"], 30).orderBy("chunk").collect():
        chunks.setdefault((r["v"], r["h"]), []).append(r)
    for r in whole.collect():
        parts = chunks.pop((r["v"], r["h"]))
        assert [c["chunk"] for c in parts] == list(range(len(parts))) and all(c["n_rows"] == 30 for c in parts[:-1])
        assert [x for c in parts for x in c["x"]] == r["x"]
    assert not chunks
