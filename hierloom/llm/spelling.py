"""Group the spelling variants of a corpus: each word with its commoner near word.

Letters are hashed to a few symbols, which shortens the list of all strings
one edit away from a word. Two words one edit apart are still one edit apart,
or equal, when written in those symbols. So each word's reduced neighbourhood
is joined with the reduced vocabulary, and the edit distance of the original
words decides. A vocabulary may have many millions of words, so no join sends
one to all workers, which would pass it through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hierloom.llm.tables import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")
SYMBOLS = 5
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
INVERSE = pow(BASE, -1, 1 << 64)


def lower_latin(text: str) -> str:
    """``text`` with A-Z alone in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts; null texts hold none.

    A word is a run of Latin letters as long as possible, with A-Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column("text"):
                found.update(LETTERS.findall(lower_latin(text.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = docs.select(docs[text_col].alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def same_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, with their code points as rows."""
    sizes = words.str.len().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer("".join(words.iloc[at]).encode("utf-32-le"), np.uint32).reshape(len(at), size)


def reduced_keys(letters: np.ndarray, edited: bool = True) -> np.ndarray:
    """Each word's reduced key and, if ``edited``, all keys one edit away; words are rows of code points.

    A reduced word's key is the sum of its symbols (1 and up) times powers of ``BASE``.
    """
    rows, size = letters.shape
    symbols = (letters.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    powers = np.cumprod(np.r_[1, np.full(size, BASE, np.uint64)].astype(np.uint64))
    before = np.c_[np.zeros(rows, np.uint64), np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64)]
    own, after = before[:, -1:], before[:, -1:] - before
    if not edited:
        return own.view(np.int64)
    found = [own, before[:, :-1] + after[:, 1:] * np.uint64(INVERSE)]  # deleted
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        found.append(before + symbol * powers + after * np.uint64(BASE))  # inserted
        found.append(own + (symbol - symbols) * powers[:-1])  # replaced
    return np.hstack(found).view(np.int64)


@F.pandas_udf(LongType())
def reduced_key(words: pd.Series) -> pd.Series:
    found = np.empty(len(words), np.int64)
    for at, letters in same_length(words):
        found[at] = reduced_keys(letters, edited=False)[:, 0]
    return pd.Series(found)


@F.pandas_udf(ArrayType(LongType()))
def neighbourhood(words: pd.Series) -> pd.Series:
    """Each word's reduced key and all keys one edit away from it, each once."""
    found = np.empty(len(words), object)
    for at, letters in same_length(words):
        keys = np.sort(reduced_keys(letters), 1)
        first = np.diff(keys, axis=1, prepend=keys[:, :1] - 1) != 0
        for row, k, new in zip(at, keys, first):
            found[row] = k[new]
    return pd.Series(found)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different ``words`` (``word``, ``n``) exactly one edit apart: ``word``, ``near`` and the latter's ``near_n``.

    An edit inserts, deletes or replaces one code point. Every pair comes both ways.
    """
    asked = words.select("word", F.explode(neighbourhood("word")).alias("key"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), reduced_key("word").alias("key"))
    return asked.join(known.hint("merge"), "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last of the words reached from ``word`` to ``form``, from there to its form, and so on.

    Each round doubles the steps taken. Forms must not lead back to a word.
    """
    found = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        found = stored(found, "word-roots")
        if found.where("moved").isEmpty():
            return found.drop("moved")
        on = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(on.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.expr("next is not null").alias("moved"))


def group_variants(counts: DataFrame, least_letters: int = 5, least_n: int = 3, times: int = 2) -> DataFrame:
    """The commoner spelling of each word of ``counts`` (``word``, ``n``: unique words and their occurrences).

    Takes part: every word of at least ``least_letters`` code points and
    ``least_n`` occurrences; null words don't. A word's ``form`` is the most
    frequent word one edit away, of equally frequent ones the first in
    code-point order, if it is at least ``times`` as frequent (2 or more);
    otherwise null. ``root`` is where following the forms ends, the word itself
    if it has none. ``n_near`` counts the words one edit away, ``form_n`` is
    the form's ``n``.
    """
    words = stored(counts.select("word", F.col("n").cast("long").alias("n")).where(
        (F.length("word") >= least_letters) & (F.col("n") >= least_n)), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("first"))
    common = -F.col("first.n") >= times * F.col("n")
    found = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("first.near")).alias("form"),
        F.when(common, -F.col("first.n")).alias("form_n")), "word-forms")
    return found.join(follow(found.where("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
