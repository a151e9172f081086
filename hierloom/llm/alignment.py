"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes, and where both end a token, a group of
tokens ends. Most groups hold one token of each. Such a stretch is skipped in
probes that double in length: while the two lists of token ends, laid over each
other at the current shift, are equal, nothing in between needs a look. Only
groups with more tokens are walked through, and they change the shift.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hierloom.llm.tables import stored

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_CHARS = 1 << 20  # texts are aligned, and their pairs counted, in batches of about so many characters
FILE_BATCHES = 16  # aligned batches in a file, each of a few megabytes
SPACE = "▁"
ALIGNED = pa.schema([
    ("batch", pa.int64()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("links", pa.list_(pa.int32())),
    ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string()))])


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(other)}


class BytePairs:
    """The vocabulary of a byte-level ``tokenizer.json`` file. Special tokens inside texts are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        signs, vocabulary = byte_of_sign(), found["model"]["vocab"]
        special = {token["content"] for token in found["added_tokens"]}
        self.ranks = {bytes(signs[c] for c in name): i for name, i in vocabulary.items() if name not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in found["model"]["merges"]]
        if found["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{path} is no byte-level vocabulary whose ids follow its merges")

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def spelt(self) -> list[bytes]:
        """The bytes of each id."""
        found = [b""] * (1 + max(self.ranks.values()))
        for piece, i in self.ranks.items():
            found[i] = piece
        return found

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(f" {text}")


class SentencePieces:
    """A SentencePiece model file, which reads each text as if a space stood before it."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.model = file.read()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def spelt(self) -> list[bytes]:
        """The bytes of each id; none for control signs."""
        model = self._processor
        return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                else name.replace(SPACE, " ").encode() for i in range(model.get_piece_size()) for name in [model.id_to_piece(i)]]

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text, num_threads=1)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two lists of rising token ends that hold equal ends."""
    a, b, width, i, j, runs = a_ends.tolist(), b_ends.tolist(), a_ends.itemsize, 0, 0, []
    a_raw, b_raw = np.append(a_ends, -1).tobytes(), np.append(b_ends, -2).tobytes()  # lists never match past their last end
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            start, step, at, other = i, width, i * width, j * width
            while a_raw[at:at + step] == b_raw[other:other + step]:
                at, other, step = at + step, other + step, 2 * step
            while step > width:
                step //= 2
                if a_raw[at:at + step] == b_raw[other:other + step]:
                    at, other = at + step, other + step
            i, j = at // width, other // width
            runs.append((start, j - i, i - start))
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1
    starts, shifts, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return places, places + np.repeat(shifts, lengths)


class Aligner:
    """Aligns the tokens of two vocabularies in batches of texts."""

    def __init__(self, a: BytePairs | SentencePieces, b: BytePairs | SentencePieces) -> None:
        self.a, self.b = a, b

    @cached_property
    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(x) for x in side.spelt]) for side in (self.a, self.b))

    @cached_property
    def _written(self) -> tuple[np.ndarray, np.ndarray]:
        """Each id of both vocabularies as text, with the sign that follows inside a list, then with the one at its end."""
        return tuple(np.array([[f"{i}{sign}".encode() for sign in signs] for i in range(len(side.spelt))])
                     for side, signs in ((self.a, ",|"), (self.b, ",;")))

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both lists of ids; none if the text is null or empty, or if either doesn't spell it."""
        if text:
            a, b, whole = self.a.encode(text), self.b.encode(text), f" {text}".encode()
            if b"".join(map(self.a.spelt.__getitem__, a)) == whole == b"".join(map(self.b.spelt.__getitem__, b)):
                return a, b
        return [], []

    def groups(self, a: np.ndarray, b: np.ndarray, ends: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The groups of both lists of ids written out as ``a1,a2|b1;a3|b2,b3;``, and where each token's text ends."""
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[ends[0]] = last_b[ends[1]] = 1
        # In the text, a group's tokens of a stand before those of b.
        at_a = np.arange(len(a)) + np.r_[0, ends[1] + 1][np.cumsum(last_a) - last_a]
        at_b = np.arange(len(b)) + np.r_[ends[0] + 1, 0][np.cumsum(last_b) - last_b]
        written = np.empty(len(a) + len(b), max(x.dtype for x in self._written))
        written[at_a], written[at_b] = self._written[0][a, last_a], self._written[1][b, last_b]
        signs = written.view(np.uint8).reshape(len(written), -1)
        return signs[signs > 0], np.cumsum((signs > 0).sum(1))

    def align(self, batch: int, ids: list, texts: list) -> pa.RecordBatch:
        """One row of ``ALIGNED``: the id pairs linked in these texts and how often, then a list entry for each text.

        ``links`` names the pair of every link, in the order of the texts.
        """
        tokens = [self.tokens(text) for text in texts]
        a, b = (np.array([i for pair in tokens for i in pair[side]], np.int64) for side in (0, 1))
        sizes = self._sizes
        ends = common_ends(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
        pairs, links, times = np.unique(a[ends[0]] << 32 | b[ends[1]], return_inverse=True, return_counts=True)
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens], np.int64) for side in (0, 1))
        until_a, until = np.cumsum(n_a), np.cumsum(n_a + n_b)
        groups = np.diff(np.searchsorted(ends[0], until_a), prepend=0)
        written, text_ends = self.groups(a, b, ends)
        stops = np.r_[0, text_ends][until]
        digests = [hashlib.sha256(written[start:stop - 1]).hexdigest() if stop > start else "" for start, stop in zip(np.r_[0, stops], stops)]
        row = [batch, pairs, times, links.astype(np.int32), ids, n_a, n_b, groups, digests]
        return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, ALIGNED)], schema=ALIGNED)


def align_tokens(docs: DataFrame, a: BytePairs | SentencePieces, b: BytePairs | SentencePieces,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the tokens of two vocabularies match in each text, and how common their links are in all texts.

    A link is a token of ``a`` and one of ``b`` that end at the same byte, and
    a group the tokens up to a link. Returns a row for each row of ``docs``:
    ``doc_id`` (integer), ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair of ids is the commonest for its id of ``b``,
    or as common as that), ``count_sum`` (over the links: how often their pair
    is linked in all texts) and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not
    spelt exactly by both vocabularies have no tokens: zeros and an empty digest.
    """
    aligner = Aligner(a, b)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, chars = [], [], 0
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                ids.append(i)
                texts.append(text)
                chars += len(text or "")
                if chars >= BATCH_CHARS:
                    yield aligner.align(number, ids, texts)
                    number, ids, texts, chars = number + 1, [], [], 0
            if ids:
                yield aligner.align(number, ids, texts)
                number += 1

    columns = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    aligned = stored(columns.mapInArrow(align, from_arrow_schema(ALIGNED)), "aligned-tokens", FILE_BATCHES)
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n"))
    counts = stored(counts.select(F.col("pairs").alias("pair"), "n", F.expr("pairs & 4294967295").alias("b")), "pair-counts")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    known = counts.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    # A batch asks once for each of its pairs, not for each link.
    asked = aligned.select("batch", F.posexplode("pairs").alias("place", "pair")).join(known, "pair").select(
        F.col("batch").alias("asker"), "place", "n", "best")

    def total(rows: pa.Table, known: pa.Table) -> pa.Table:
        n, best = (np.zeros(len(known), np.int64) for _ in range(2))
        places = known.column("place").to_numpy()
        n[places], best[places] = known.column("n").to_numpy(), known.column("best").to_numpy()
        row = {name: rows.column(name).combine_chunks().flatten() for name in rows.column_names if name != "batch"}
        links, groups = row.pop("links").to_numpy(), row["n_groups"].to_numpy()
        until = np.r_[0, np.cumsum(groups)]
        sums = {name: np.diff(np.r_[0, np.cumsum(values[links])][until]) for name, values in (("n_best", best), ("count_sum", n))}
        return pa.table({**{name: row[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}, "n_links": row["n_groups"], **sums,
                         "groups_sha256": row["groups_sha256"]})

    return aligned.drop("pairs", "times").groupBy("batch").cogroup(asked.groupBy("asker")).applyInArrow(
        total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
