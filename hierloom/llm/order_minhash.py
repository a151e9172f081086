"""Order MinHash: document fingerprints that tell how much text two documents share in the same order.

The k-mers of a text are its shingles of five words, each numbered among its
equals in the order of the text. A k-mer and its number are hashed together, so
repeats are apart like any two k-mers and the fingerprint tells how often
passages occur. Each falls by that hash into one of ``SLOTS`` slots, which
selects its two smallest. The two are put back into the order in which they stand in the text and
hashed as a pair, so moved passages change the fingerprint as edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.llm.words import SHINGLE_WORDS, words

SLOTS = 64
SELECTED = 2
# A selected k-mer is one long: 6 bits of slot, 37 more of the hash, 20 of the place in the text.
PLACE_BITS = 20
SLOT_SHIFT = 57
FILLER = (1 << SLOT_SHIFT) - 1
EMPTY = "----"


def _slot(packed: Column) -> Column:
    return F.shiftright(packed, SLOT_SHIFT)


def _kmer(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _packed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hashed, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(place)


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text_col`` as column ``name``: four hex digits for each slot.

    Equal texts have equal fingerprints. Null texts and texts without words
    have only empty slots; a text of fewer than five words is one k-mer.
    Places in texts of over a million k-mers are told apart in steps of 2, 4, …
    """
    keep = [c for c in docs.columns if c != name]
    hashed = docs.select(*keep, F.transform(words(F.coalesce(text_col, F.lit(""))), lambda w: F.xxhash64(w)).alias("_words"))
    last = F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))
    step = F.greatest(F.ceil(F.log2(last + 1.0)) - PLACE_BITS, F.lit(0)).cast("int")
    found = F.transform(F.sequence(F.lit(0), last), lambda i: _packed(
        F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE_WORDS))),
        F.call_function("shiftright", i, F.col("_step")).cast("long")))
    # Two fillers stand last in every slot, so that each slot selects two.
    fillers = F.array(*(F.lit((slot << SLOT_SHIFT) + FILLER) for slot in range(SLOTS) for _ in range(SELECTED)))
    none = F.array().cast("array<bigint>")
    kmers = hashed.select(*keep, "_words", step.alias("_step")).select(
        *keep, F.sort_array(F.when(F.size("_words") > 0, found).otherwise(none)).alias("_kmers"))
    # Equal k-mers now stand together in the order of the text; each run of them is numbered from 0.
    runs = kmers.select(*keep, "_kmers", F.filter(F.transform("_kmers", lambda x, i: i), lambda i: (i == 0) | (
        _kmer(F.get("_kmers", i)) != _kmer(F.get("_kmers", i - 1)))).alias("_starts"))
    numbers = F.flatten(F.transform("_starts", lambda start, run: F.sequence(
        F.lit(0), F.coalesce(F.get("_starts", run + 1), F.size("_kmers")) - start - 1)))
    numbered = F.zip_with("_kmers", numbers, lambda x, number: _packed(F.xxhash64(_kmer(x), number), _place(x)))
    packed = runs.select(*keep, F.sort_array(F.concat(numbered, fillers)).alias("_packed"))
    selected = packed.select(*keep, F.filter("_packed", lambda x, i: (i < SELECTED) | (
        _slot(x) != _slot(F.get("_packed", i - SELECTED)))).alias("_selected"))

    def digits(slot: Column) -> Column:
        first, second = F.get("_selected", slot * 2), F.get("_selected", slot * 2 + 1)
        pair = F.when(_place(first) <= _place(second), F.xxhash64(_kmer(first), _kmer(second))).otherwise(
            F.xxhash64(_kmer(second), _kmer(first)))
        empty = first.bitwiseAND(F.lit(FILLER)) == FILLER
        return F.when(empty, EMPTY).otherwise(F.lpad(F.lower(F.hex(pair.bitwiseAND(F.lit(0xFFFF)))), 4, "0"))

    return selected.select(*keep, F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), digits), "").alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of equal slots among those filled in either fingerprint; 1 for two without any."""
    part = lambda name, i: F.substring(F.col(name), i * 4 + 1, F.lit(4))
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    filled = F.size(F.filter(slots, lambda i: (part(a, i) != EMPTY) | (part(b, i) != EMPTY)))
    same = F.size(F.filter(slots, lambda i: (part(a, i) == part(b, i)) & (part(a, i) != EMPTY)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(same / F.greatest(filled, F.lit(1)))
