"""Toxicity of texts from the average of their character n-gram vectors.

A text is the bag of its character n-grams within words, word ends included.
Each n-gram is hashed to a row of an embedding table; the mean of the rows
goes into a linear softmax, and table and softmax are trained together. A
misspelt or unseen word shares most n-grams with the word it stands for, and
so its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.samples import balanced_sample
from hierloom.llm.tables import texts

LENGTHS = (3, 4, 5)
TABLE_BITS = 18
BYTES_AT_ONCE = 1 << 20
SPACE = 32
# Letters stay, capitals become small, every other ASCII character ends a word.
PLAIN = np.array([c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else SPACE for c in range(256)], np.uint8)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Table rows of all n-grams of ``text``, repeats included, a piece of the text at a time."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    for start in range(0, len(data), BYTES_AT_ONCE):
        part = PLAIN[data[start:start + BYTES_AT_ONCE + max(LENGTHS) - 1]]
        spaces = np.r_[0, np.cumsum(part == SPACE)]
        codes, found = part.astype(np.uint32), []
        for length in range(2, max(LENGTHS) + 1):
            if len(codes) < 2:
                break
            codes = codes[:-1] * np.uint32(0x01000193) ^ part[length - 1:]
            if length in LENGTHS:
                here = codes[:BYTES_AT_ONCE]  # the rest belongs to the next piece
                inner = spaces[length - 1:length - 1 + len(here)] - spaces[1:1 + len(here)]
                mixed = here[inner == 0] * np.uint32(0x9E3779B1)
                found.append(mixed >> np.uint32(32 - TABLE_BITS))
        if found:
            yield np.concatenate(found)


@dataclass
class SubwordModel:
    """What each n-gram adds to the log odds of a text, and their offset: the softmax applied to the table."""

    weights: np.ndarray
    offset: float

    def score(self, text: str) -> float:
        total, count = 0.0, 0
        for rows in ngrams(text):
            total += float(self.weights[rows].sum(dtype=np.float64))
            count += len(rows)
        return float(1 / (1 + np.exp(-np.clip(self.offset + total / max(count, 1), -40, 40))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 8, epochs: int = 8,
          batch: int = 32, rate: float = 0.2, seed: int = 7) -> SubwordModel:
    """Fit table and softmax by Adagrad on bags of (table rows, shares of the text)."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << TABLE_BITS, dim)).astype(np.float32)
    softmax, offset = rng.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen_table = np.full(1 << TABLE_BITS, 1e-6, np.float32)
    seen_softmax, seen_offset = np.full((dim, 2), 1e-2, np.float32), np.full(2, 1e-2, np.float32)
    usable = np.array([i for i, (rows, _) in enumerate(bags) if len(rows)], int)
    classes = [usable[labels[usable] == label] for label in (0, 1)]
    if all(map(len, classes)):  # both classes weigh the same: texts of the rarer one come more often
        usable = np.concatenate([np.resize(c, max(map(len, classes))) for c in classes])
    for _ in range(epochs if len(usable) else 0):
        rng.shuffle(usable)
        for start in range(0, len(usable), batch):
            chosen = usable[start:start + batch]
            rows = np.concatenate([bags[i][0] for i in chosen])
            shares = np.concatenate([bags[i][1] for i in chosen]).astype(np.float32)[:, None]
            sizes = np.array([len(bags[i][0]) for i in chosen])
            means = np.add.reduceat(table[rows] * shares, np.r_[0, np.cumsum(sizes)[:-1]])
            logits = means @ softmax + offset
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            to_means = np.repeat(error @ softmax.T, sizes, axis=0) * shares
            for value, seen, slope in ((softmax, seen_softmax, means.T @ error / len(chosen)), (offset, seen_offset, error.mean(axis=0))):
                seen += slope ** 2
                value -= 0.1 * slope / np.sqrt(seen)
            seen_table += np.bincount(rows, (to_means ** 2).mean(axis=1), len(table)).astype(np.float32)
            change = rate * to_means / np.sqrt(seen_table[rows])[:, None]
            for k in range(dim):
                np.subtract.at(table[:, k], rows, change[:, k])
    toxic = softmax[:, 1] - softmax[:, 0]
    return SubwordModel(table @ toxic, float(offset[1] - offset[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        per_class: int = 1500) -> SubwordModel:
    """Train on a sample of at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; others are
    ignored). Without any usable row every text scores 0.5.
    """
    @F.pandas_udf("struct<rows:array<int>,shares:array<float>>")
    def bag(column: pd.Series) -> pd.DataFrame:
        rows, shares = [], []
        for text in column:
            counts = sum((np.bincount(part, minlength=1 << TABLE_BITS) for part in ngrams(text)), np.zeros(1 << TABLE_BITS, int))
            rows.append(np.flatnonzero(counts).astype(np.int32))
            shares.append((counts[rows[-1]] / max(1, counts.sum())).astype(np.float32))
        return pd.DataFrame({"rows": rows, "shares": shares})

    sample = balanced_sample(docs, labels, id_col, text_col, label_col, per_class)
    found = sample.select("label", bag("text").alias("bag")).select("label", "bag.rows", "bag.shares").toArrow()
    columns = [found[name].combine_chunks() for name in ("rows", "shares")]
    bags = [tuple(column[i].values.to_numpy() for column in columns) for i in range(found.num_rows)]
    return train(bags, found["label"].to_numpy())


def score(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Texts without letters, null and empty ones included, get the score of the offset alone.
    """
    @F.pandas_udf("double")
    def scores(column: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in column], dtype="float64")

    return texts(docs, id_col, text_col).select("doc_id", scores("text").alias("score"))
