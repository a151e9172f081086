"""Near-duplicate documents, lines and benchmark items against brute force on small made-up tables."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from hierloom.llm import decontamination, line_dedup, simhash
from hierloom.llm.tables import connected_components, stored

SCHEMA = "doc_id long, text string, component_id string, node int"  # the last two clash with names used inside


def made_up(seed, words=40):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA)


def smallest_reachable(nodes, linked):
    best = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            best[a] = best[b] = min(best[a], best[b])
    return best


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, None)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "a b")]
    for seed in range(12):
        words = made_up(seed, 150)
        for copy in range(4):
            rows.append((10 + seed * 4 + copy, " ".join(words)))
            words = [w if k != 37 * copy % 150 else "changed" for k, w in enumerate(words)]
    prints = {i: plain_fingerprint(text) for i, text in rows}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, linked)
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    kept = simhash.one_per_group(frame(spark, [*rows, (None, "no id"), (3, "One")]))
    assert kept.columns == ["doc_id", "text", "component_id", "node"]
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([*set(expected.values()), None], key=str)
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_rows_are_judged_by_text_whatever_their_ids(spark):
    """Null and repeated ids neither hide a copy or a benchmark item nor cost another text its place."""
    one, other, item = (" ".join(made_up(seed, 60)) for seed in (901, 902, 903))
    rows = frame(spark, [(7, one), (None, one), (7, other), (8, other), (None, None), (9, ""), (None, item), (7, item)])
    kept = [(r["doc_id"], r["text"]) for r in simhash.one_per_group(rows).collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (7, other), (7, item), (9, "")], key=str)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = [(r["doc_id"], r["text"]) for r in decontamination.without_items(rows, benchmark).collect()]
    assert sorted(left, key=str) == sorted([(7, one), (None, one), (7, other), (8, other), (None, None), (9, "")], key=str)


@pytest.mark.parametrize("piece_rows", [5, 20_000])
def test_simhash_links_whole_crowds(spark, monkeypatch, piece_rows):
    """Fingerprints in one tight cluster stay linked however their meeting places are split."""
    monkeypatch.setattr(simhash, "PIECE_ROWS", piece_rows)
    base = 0x0123456789ABCDEF
    values = [base ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(9), 2)] + [~base, ~base ^ 7, ~base ^ 0xF0]
    links = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3))
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    expected = smallest_reachable(values, near)
    found = dict(links.collect())
    assert {v: found.get(v, v) for v in values} == expected


def test_repeated_lines_go_once(spark):
    line, other, own = (" ".join(made_up(k, 30)) for k in (1, 2, 3))
    near = line.replace(line.split()[7], "edited", 1)
    docs = [(5, f"{own}\n{line}"), (3, f"{line.upper()}\n{other}\n{line}"), (9, f"{near}\nfour words stay here\nfour words stay here"),
            (11, None), (12, ""), (13, line), (None, f"{other}\nlast one without an id here")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, docs)).collect()}
    assert found[3] == line.upper() and found[5] == own and found[13] == ""
    assert found[9] in (f"{near}\nfour words stay here\nfour words stay here", "four words stay here\nfour words stay here")
    assert found[11] is None and found[12] == "" and found[None] == docs[-1][1]
    assert line_dedup.dedup_lines(frame(spark, [])).columns == ["doc_id", "text", "component_id", "node"]


def test_near_lines_match_their_group(spark):
    """Lines with one word changed late in a long line share a block for most words; all found pairs are near."""
    words = made_up(4, 200)
    rows = [(k, " ".join("edited" if i == 10 * k else w for i, w in enumerate(words))) for k in range(1, 12)]
    left = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, rows)).collect()}
    assert left[1] == rows[0][1]
    assert sum(text != "" for text in left.values()) <= 3


def test_lines_within_five_bits_always_meet(spark):
    """Wherever the differing bits of two fingerprints lie, up to five of them don't keep near lines apart."""
    rows = []
    for seed in range(60):
        words = made_up(1000 + seed, 120)
        rows += [(2 * seed, " ".join(words)), (2 * seed + 1, " ".join(["edited", *words[1:]]))]
    prints = {r["doc_id"]: r["print"] for r in line_dedup.line_fingerprints(frame(spark, rows)).collect()}
    apart = {k: prints[k] ^ prints[k + 1] for k in range(0, 120, 2)}
    near = {k for k, bits in apart.items() if bits.bit_count() <= 5}
    assert any(all(apart[k] >> 21 * lane & 0xFFFFF for lane in range(3)) for k in near)
    left = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, rows)).collect()}
    assert {k for k in near if left[k + 1] != ""} == set()


def test_lines_are_shuffled_once_to_meet(spark):
    """Both sides of the join are the same rows, whatever the order of the table's columns."""
    rows = spark.createDataFrame([(7, 30, 1), (6, 31, 2), (~7, 30, 3)], "print long, n_chars int, line_id long")
    met = line_dedup.lines_that_meet(stored(rows, "lines"), 0.8)
    assert {row["line_id"] for row in met.collect()} == {1, 2}
    assert "ReusedExchange" in met._jdf.queryExecution().executedPlan().toString()


def test_edits_by_word_are_never_fewer_than_the_edit_distance(spark):
    """Made-up lines with words changed, dropped, added and swapped; an only or empty word is an edge of the walk."""
    rng, rows = random.Random(8), [("", ""), ("one", ""), ("", "one"), ("a", "b c d"), ("a  b", "a b"), ("a b c", "c")]
    for seed in range(60):
        words = made_up(seed, 25)
        other = list(words)
        for _ in range(seed % 5):
            k = rng.randrange(len(other))
            other[k:k + 1] = rng.choice([[], ["new"], [other[k], "new"], [other[k], other[k - 1]]])
        rows.append((" ".join(words), " ".join(other)))
    pairs = spark.createDataFrame(rows, "a string, b string").withColumns({"x": F.split("a", " "), "y": F.split("b", " ")})
    found = pairs.select(line_dedup.edits_by_word(F.col("x"), F.col("y")).alias("edits"), F.levenshtein("a", "b").alias("least"),
                         (F.col("a") == F.col("b")).alias("same")).collect()
    assert all(r["edits"] >= r["least"] for r in found)
    assert all(r["edits"] == 0 for r in found if r["same"])


def test_every_line_takes_part_on_request(spark):
    rows = [(1, "ja\nnein"), (2, "ja\n\nwohl"), (3, "\nja")]
    left = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, rows), min_words=0, min_chars=0).collect()}
    assert left == {1: "ja\nnein", 2: "\nwohl", 3: ""}
    assert {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, rows)).collect()} == dict(rows)


def test_long_lines_of_few_words_go_once(spark):
    """Made-up lines without spaces, with tabs, and of few long words: exact and near copies go, short lines stay."""
    rng = random.Random(5)
    signs = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(200))
    long_lines = [signs, "\t".join(made_up(6, 30)), "donaudampfschifffahrt elektrizitaetswerk", "ha " * 20 + "ha"]
    short = "four words stay here\n你好\n\n"
    near = signs[:90] + "x" + signs[91:]
    rows = [(1, "\n".join(long_lines)), (2, "\n".join(long_lines)), (3, near), (4, short), (5, short)]
    left = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, rows)).collect()}
    assert left == {1: rows[0][1], 2: "", 3: "", 4: short, 5: short}


def test_benchmark_items_match_brute_force(spark):
    items = [(k, " ".join(made_up(100 + k, 6 + 5 * k))) for k in range(8)] + [(20, "two words"), (21, None), (None, "no id at all here"), (22, "")]
    docs = [(99, None), (98, ""), (97, "Two  words"), (96, "more than two words in here")]
    for k in range(8):
        words = items[k][1].split()
        for cut in range(0, 4):
            docs.append((k * 10 + cut, " ".join([*made_up(k, 300), *words[cut:], *made_up(k + 50, 300)]).upper()))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    expected = {(d, i) for d, text in docs for i, item in items
                if i is not None and shingles(item) and 5 * len(shingles(item) & shingles(text)) >= 4 * len(shingles(item))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(frame(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    left = decontamination.without_items(frame(spark, docs), benchmark)
    assert {r["doc_id"] for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert decontamination.find_items(frame(spark, docs), benchmark.limit(0)).count() == 0
