"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Each line gets a 60-bit SimHash of its different words; each word counts once,
so that separators do not make lines look alike. Lines of few words for their
length, as in scripts without spaces, get one of their runs of three characters.
Lines that are short both in words and in characters are left alone by default.
Lines meet in every pair of the seven blocks that it has, if their lengths fall
into one class: fingerprints within five bits always agree in such a pair, those
further apart often do. The classes of each pair of blocks are shifted against
those of the others, so that a border between two lengths parts them in few.
There a pair of lines is taken up when few bits differ and the lengths allow
the asked similarity, and it counts when the edit distance says so. Large groups of near copies never become a list of all their pairs: lines
are first tied to one line of their block, and only lines of different groups
that still share a block are compared with each other.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.llm.tables import connected_components, stored, texts

# Lines below both are everyday phrases rather than copied passages; they stay unless the caller says otherwise.
MIN_WORDS, MIN_CHARS = 5, 25
# With more characters for each different word, a line's words say too little about it.
CHARS_A_WORD = 16
LANES, SHIFTS = 3, 20
LANE_BITS = SHIFTS + 1
LANE_ONES = sum(1 << LANE_BITS * lane for lane in range(LANES))
BLOCKS = 7
BLOCK_BITS = 9  # the widest block; 60 bits make four of 9 and three of 8
# Lines of one length class differ by less than this in the logarithm of their length.
LENGTH_CLASS = 0.4
# Of 60 bits; near lines differ in about 6, unrelated ones in about 20.
MAX_BITS = 10
# Lines whose text is looked up through a broadcast of their keys (24 bytes each); more are joined by shuffle.
BROADCAST_ROWS = 1_000_000
SMALL_EDIT = 32


def normalised(line: Column) -> Column:
    return F.lower(F.trim(line))


def line_keys(line: Column) -> tuple[Column, Column]:
    """A 128-bit key of the line's text, in two parts."""
    return F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("key2")


def different_words(line: Column) -> Column:
    return F.array_distinct(F.split(line, " "))


def has_few_words(words: Column, n_chars: Column) -> Column:
    """Whether a line of so many characters is told by its characters rather than its different ``words``."""
    return (n_chars >= MIN_CHARS) & (F.size(words) < F.greatest(F.lit(MIN_WORDS), n_chars / CHARS_A_WORD))


def line_fingerprints(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``copy``, ``pos``, both line keys, ``n_chars`` and ``print`` of each compared line.

    Counts of three fingerprint bits share one long sum, in lanes of 21 bits.
    Adding to each lane what lifts a majority to 2^20 sets its top bit, so the
    three bits are read at once.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select("doc_id", "copy", "pos", normalised(F.col("line")).alias("line"))
    lines = lines.select("doc_id", "copy", "pos", *line_keys(F.col("line")), F.length("line").alias("n_chars"),
                         "line", different_words(F.col("line")).alias("words"))
    runs = F.array_distinct(F.regexp_extract_all("line", F.lit("(?s)(?=(.{3}))"), F.lit(1)))
    parts = F.when(has_few_words(F.col("words"), F.col("n_chars")), runs).otherwise(F.col("words"))
    keys = ["doc_id", "copy", "pos", "key", "key2", "n_chars"]
    hashed = lines.select(*keys, F.explode(parts).alias("part")).select(*keys, F.xxhash64("part").alias("hash"))
    sums = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *(
        F.try_sum(F.shiftright("hash", i).bitwiseAND(F.lit(LANE_ONES))).alias(f"bits{i}") for i in range(SHIFTS)))
    lift = (F.lit(1 << SHIFTS) - F.floor(F.col("n") / 2) - 1) * F.lit(LANE_ONES)
    sums = sums.where((F.col("n") >= min_words) | (F.col("n_chars") >= min_chars)).withColumn("lift", lift)
    bits = [F.shiftleft(F.shiftright(F.col(f"bits{i}") + F.col("lift"), SHIFTS).bitwiseAND(F.lit(LANE_ONES)), i)
            for i in range(SHIFTS)]
    return sums.select(*keys, reduce(Column.bitwiseOR, bits).alias("print"))


def meeting_places(fingerprint: Column, n_chars: Column) -> Column:
    """A number for each pair of blocks, made of both blocks' bits, the class of the length and the pair's place in the list."""
    packed = reduce(Column.bitwiseOR, (
        F.shiftright(fingerprint, lane).bitwiseAND(F.lit((1 << SHIFTS) - 1 << SHIFTS * lane)) for lane in range(LANES)))
    edges = [LANES * SHIFTS * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [F.shiftright(packed, start).bitwiseAND(F.lit((1 << end - start) - 1)) for start, end in pairwise(edges)]
    pairs = list(combinations(blocks, 2))
    length = F.log(F.greatest(n_chars, F.lit(1))) / LENGTH_CLASS
    return F.array(*(
        F.shiftleft(F.floor(length + k / len(pairs)) * len(pairs) + k, 2 * BLOCK_BITS) + F.shiftleft(a, BLOCK_BITS) + b
        for k, (a, b) in enumerate(pairs)))


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Few differing bits, and lengths that the similarity allows."""
    return (F.bit_count(F.col(f"{a}.print").bitwiseXOR(F.col(f"{b}.print"))) <= MAX_BITS) & (
        F.least(f"{a}.n_chars", f"{b}.n_chars") >= F.greatest(f"{a}.n_chars", f"{b}.n_chars") * similarity)


def edits_by_word(a: Column, b: Column) -> Column:
    """Characters that one way of turning the words ``a`` into ``b`` touches; the edit distance is never larger.

    It walks along both lists, skips a word that only one side has, and rewrites
    a word that differs. Lines with a few changed words need no more than this,
    at a cost that grows with their words and not with the square of their length.
    """
    def state(at: Column, edits: Column) -> Column:
        return F.struct(at.alias("at"), edits.alias("edits"))

    def step(walk: Column, i: Column) -> Column:
        at, edits = walk["at"], walk["edits"]
        word, other = F.get(a, i), F.get(b, at)
        return (F.when(word == other, state(at + 1, edits))
                .when(other.isNull() | (F.get(a, i + 1) == other), state(at, edits + F.length(word) + 1))
                .when(F.get(b, at + 1) == word, state(at + 2, edits + F.length(other) + 1))
                .otherwise(state(at + 1, edits + F.greatest(F.length(word), F.length(other)))))

    def with_rest(walk: Column) -> Column:
        rest = F.slice(b, walk["at"] + 1, F.greatest(F.size(b) - walk["at"], F.lit(0)))
        return walk["edits"] + F.aggregate(rest, F.lit(0), lambda total, word: total + F.length(word) + 1)

    return F.aggregate(F.sequence(F.lit(0), F.size(a) - 1), state(F.lit(0), F.lit(0)), step, with_rest)


def _verified(pairs: DataFrame, line_texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose edit distance is within the share of the longer line that the similarity leaves."""
    both = pairs.join(line_texts.toDF("a", "text_a"), "a").join(line_texts.toDF("b", "text_b"), "b")
    most = F.floor(F.greatest(F.length("text_a"), F.length("text_b")) * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")
    distance = lambda limit: F.call_function("levenshtein", F.col("text_a"), F.col("text_b"), limit)  # -1 beyond it
    small = F.least(most, F.lit(SMALL_EDIT))
    # A cheap look at the words first: lines that SimHash rightly calls near share most of them.
    word_sets = [different_words(F.col(c)) for c in ("text_a", "text_b")]
    few = [has_few_words(words, F.length(c)) for words, c in zip(word_sets, ("text_a", "text_b"), strict=True)]
    both = both.where(few[0] | few[1] | (
        F.size(F.array_intersect(*word_sets)) * 2 >= F.greatest(*map(F.size, word_sets))))
    # Few bytes but much work, so it is dealt out by rows; storing the answers keeps the work behind that.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (edits_by_word(F.col("words_a"), F.col("words_b")) <= most) | (distance(small) >= 0) | ((most > SMALL_EDIT) & (distance(most) >= 0))
    # The words are columns of their own, since the walk would split the texts again at every step.
    both = both.repartition(parts).withColumns({"words_a": F.split("text_a", " "), "words_b": F.split("text_b", " ")})
    return stored(both.select("a", "b", near.alias("near")), "compared-lines").where("near").select("a", "b")


def lines_that_meet(lines: DataFrame, similarity: float) -> DataFrame:
    """``line_id``, ``print``, ``n_chars`` and ``block`` of each line in every block where another line may be near it."""
    # In the table's own order: Spark then sees that both sides of the join are the same rows, and shuffles them once.
    columns = [c for c in lines.columns if c in ("line_id", "print", "n_chars")]
    met = lines.select(*columns, F.explode(meeting_places(F.col("print"), F.col("n_chars"))).alias("block"))
    return met.alias("a").join(
        met.alias("b").hint("merge"), (F.col("a.block") == F.col("b.block")) & (F.col("a.line_id") != F.col("b.line_id"))
        & _may_match("a", "b", similarity), "left_semi")


def near_line_groups(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of the distinct ``lines`` (``line_id``) that are near copies of others."""
    shared = stored(lines_that_meet(lines, similarity), "shared-blocks")

    wanted = stored(lines.join(shared.select("line_id").distinct(), "line_id", "left_semi").select(
        "line_id", "key", "key2"), "wanted-lines")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    split = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(normalised(F.col("line")).alias("line"))
    line_texts = stored(split.select("line", *line_keys(F.col("line"))).join(wanted, ["key", "key2"]).groupBy(
        "line_id").agg(F.first("line").alias("line")), "line-texts")

    first = shared.groupBy("block").agg(F.min("line_id").alias("b"))
    tied = _verified(shared.join(first, "block").where("line_id <> b").select(
        F.col("line_id").alias("a"), "b").distinct(), line_texts, similarity)
    groups = connected_components(tied)
    placed = stored(shared.join(groups, shared["line_id"] == groups["node"], "left").select(
        "line_id", "print", "n_chars", "block", F.coalesce("component", "line_id").alias("component")), "placed-lines")
    apart = placed.alias("a").join(
        placed.alias("b"), (F.col("a.block") == F.col("b.block")) & (F.col("a.component") < F.col("b.component"))
        & _may_match("a", "b", similarity)).select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b")).distinct()
    return connected_components(tied.union(_verified(apart, line_texts, similarity)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                   min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines to remove: ``doc_id``, ``copy`` (hash of the whole text) and ``positions`` (from 0).

    Of each group of equal or near lines, the one in the smallest document id
    (null first) stays, and there the one that comes first. Lines with fewer
    than ``min_words`` different words and fewer than ``min_chars`` characters
    are left alone; with both at 0 every line takes part, blank ones included.
    """
    docs = texts(docs, id_col, text_col)
    lines = stored(line_fingerprints(docs, min_words, min_chars), "lines")
    place = F.struct("doc_id", "copy", "pos")
    distinct = stored(lines.groupBy("key", "key2").agg(
        F.min(place).alias("kept"), F.count("*").alias("n"), F.first("print").alias("print"),
        F.first("n_chars").alias("n_chars")).withColumn("line_id", F.monotonically_increasing_id()), "distinct-lines")
    groups = near_line_groups(docs, distinct, similarity)
    known = distinct.join(groups, distinct["line_id"] == groups["node"], "left").where("n > 1 or component is not null")
    known = known.select("key", "key2", "kept", F.coalesce("component", "line_id").alias("component"))
    kept = known.groupBy("component").agg(F.min("kept").alias("kept"))
    known = known.drop("kept").join(kept, "component").select("key", "key2", "kept")
    return lines.join(known, ["key", "key2"]).where(~place.eqNullSafe(F.col("kept"))).groupBy("doc_id", "copy").agg(
        F.collect_list("pos").alias("positions"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without their repeated lines, all columns in place; ``text_col`` holds what is left.

    Null texts stay null. A document that loses every line has an empty text.
    Rows with the same id and text count as one document and keep the same lines.
    """
    gone = repeated_lines(docs, id_col, text_col, similarity, min_words, min_chars)
    lines = F.split(docs[text_col], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["positions"])
    text = F.when(gone["positions"].isNull(), docs[text_col]).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    matches = docs[id_col].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs[text_col]) == gone["copy"])
    return docs.join(gone, matches, "left").select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
