"""Near-duplicate documents by SimHash, with the points of a covering code as meeting places.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit in one of their halves. Each half is covered by the 2^27 words of a
code with covering radius 1 on 32 bits: those whose set bit positions (0 to
31) have the exclusive-or 0. Whatever lies within one bit of a half then lies
within two bits of the code word nearest to that half, so each fingerprint is
copied to all code words within radius 1 plus 1 of its halves (17 or fewer a
half) and compared only with the fingerprints it meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.tables import connected_components, place, stored, texts

SEED = 42
SHINGLES_AT_ONCE = 100_000
# Most fingerprints of one code word that are compared in one piece; more are split into pairs of pieces.
PIECE_ROWS = 20_000
# Groups up to this size are compared pair by pair, all groups at once.
SMALL_GROUP = 16


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, lower-cased in A-Z; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
    total, ones = len(words) - length + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(n)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def flips_to_code_words(syndrome: int) -> list[int]:
    """Bit flips, of two positions at most, that turn a word with this exclusive-or of positions into code words."""
    if syndrome == 0:
        return [0, 1]
    return [1 << syndrome] + [1 << i | 1 << (i ^ syndrome) for i in range(32) if i < i ^ syndrome]


FLIPS = [np.array(flips_to_code_words(s), np.int64) for s in range(32)]


def anchors(prints: np.ndarray) -> list[np.ndarray]:
    """For each fingerprint, the code words near its halves; bit 32 tells the upper half's."""
    found = []
    for half in (0, 1):
        words = prints.astype("<i8").view("<u4").reshape(-1, 2)[:, half].astype(np.int64)
        bits = words[:, None] >> np.arange(32) & 1
        syndromes = np.bitwise_xor.reduce(bits * np.arange(32), axis=1)
        found.append([(w ^ FLIPS[s]) + (half << 32) for w, s in zip(words, syndromes, strict=True)])
    return [np.concatenate(pair) for pair in zip(*found, strict=True)]


def forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``max_bits`` of each other, without listing all pairs."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield np.full(len(found), one), found


def group_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links inside each group; ``groups`` is sorted."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    found = [(prints[:0], prints[:0])]
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((groups[step:] == groups[:-step]) & small[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found.append((prints[at], prints[at + step]))
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        found.extend(forest(prints[starts[k]:starts[k] + sizes[k]], max_bits))
    return pd.DataFrame({"a": np.concatenate([x for x, _ in found]),
                         "b": np.concatenate([y for _, y in found])}).drop_duplicates()


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values within ``max_bits`` (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: halves are compared within one bit")

    @F.pandas_udf("array<long>")
    def near_anchors(column: pd.Series) -> pd.Series:
        return pd.Series(anchors(column.to_numpy(np.int64)))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last group so far, which may go on in the next batch
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if batch.empty:
                continue
            keys = batch[["anchor", "piece", "other"]].to_numpy()
            groups = np.r_[0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]
            last = int(np.searchsorted(groups, groups[-1]))
            held = batch.iloc[last:]
            yield group_links(groups[:last], batch["fingerprint"].to_numpy()[:last], max_bits)
        if held is not None:
            yield group_links(np.zeros(len(held)), held["fingerprint"].to_numpy(), max_bits)

    met = prints.select("fingerprint", F.explode(near_anchors("fingerprint")).alias("anchor"))
    crowded = stored(met.groupBy("anchor").count().where(F.col("count") > PIECE_ROWS).select(
        "anchor", F.ceil(F.col("count") / PIECE_ROWS).alias("pieces")), "crowded-anchors")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("pieces", F.lit(1)))
    dealt = met.join(crowded, "anchor", "left").select(
        "fingerprint", "anchor", own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("pieces", F.lit(1)) - 1)).alias("with"))
    dealt = dealt.select("fingerprint", "anchor", F.least("own", "with").alias("piece"),
                         F.greatest("own", "with").alias("other"))
    keys = ["anchor", "piece", "other"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id that chains of links reach, one row per input row. Ids may be
    of any type that has an order. Texts
    without words (null, empty, white space) have fingerprint 0 and are linked
    like any other. Rows without an id take part; ``component_id`` is null
    where no member has an id.
    """
    @F.pandas_udf("long")
    def fingerprints(column: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in column], dtype="int64")

    marked = stored(texts(docs, id_col, text_col).select("doc_id", fingerprints("text").alias("fingerprint")),
                    "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_links(prints, max_bits))
    grouped = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, all columns unchanged.

    Every row is judged by its text. Rows without an id come last in their
    group, and of rows that share an id the text decides. Rows equal in id and
    text count as one.
    """
    marked = docs.withColumn("_place", place(docs[id_col], docs[text_col]))
    first = near_duplicates(marked, "_place", text_col, shingle_words, max_bits).select("component_id").distinct()
    return marked.join(first, marked["_place"] == first["component_id"], "left_semi").dropDuplicates(["_place"]).drop("_place")
