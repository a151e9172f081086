"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

An Aho-Corasick automaton over all pieces reads a text once. At each position
it names, along its output links, every piece that ends there, and the best
score of the position is the best of the piece scores added to the best score
of the position where the piece begins. Characters that no piece covers are
spelt as bytes, so every text comes back unchanged.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from hierloom.llm.tables import texts

SPACE = "▁"  # stands for a space in the pieces
# No piece goes on after a space that follows a word, so words with the spaces before them are encoded apart.
WORD = re.compile(f" *[^ {SPACE}]+| +|{SPACE}")
REMEMBERED_WORDS = 300_000
SLICE_ROWS = 200  # texts that a worker holds encoded at a time
REMEMBERED_CHARS = 40
SPELT = -1e3  # score of a character spelt as bytes: worse than any way through the pieces


@dataclass
class Pieces:
    """A vocabulary: text and score of each id, and the ids of the 256 single bytes."""

    names: list[str | None]
    scores: list[float]
    bytes_from: int
    _known: dict = field(default_factory=dict)
    _automaton: object = None
    _spelt: list[bytes] | None = None

    def __getstate__(self) -> dict:
        return {"names": self.names, "scores": self.scores, "bytes_from": self.bytes_from,
                "_known": {}, "_automaton": None, "_spelt": None}

    def _find(self) -> object:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for i, name in enumerate(self.names):
                if name:
                    self._automaton.add_word(name, (len(name), self.scores[i], i))
            self._automaton.make_automaton()
        return self._automaton

    def _word(self, word: str) -> array:
        """Ids of the best segmentation of ``word``."""
        if word != SPACE:  # a text's own sign for a space must not turn into one
            matches = self._find().iter(word.replace(" ", SPACE))
        else:
            matches = ()
        size = len(word)
        # For each position: the best score, and start and id of its last piece; id -1 is a character spelt as bytes.
        best, starts, ids = [0.0] + [-math.inf] * size, list(range(-1, size)), [-1] * (size + 1)
        done = 0
        for last, (length, piece_score, i) in matches:
            while done < last:
                done += 1
                if ids[done] < 0:
                    best[done] = best[done - 1] + SPELT
            score = best[last + 1 - length] + piece_score
            if score > best[last + 1]:
                best[last + 1], starts[last + 1], ids[last + 1] = score, last + 1 - length, i
        found, at = [], size
        while at:
            found.extend([ids[at]] if ids[at] >= 0 else [self.bytes_from + b for b in reversed(word[at - 1].encode())])
            at = starts[at]
        return array("i", reversed(found))

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, which is read as if a space stood before it; none for an empty text."""
        found, known = array("i"), self._known
        for word in WORD.findall(f" {text}") if text else ():
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= REMEMBERED_CHARS and len(known) < REMEMBERED_WORDS:
                    known[word] = ids
            found.extend(ids)
        return np.frombuffer(found, np.int32) if found else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; ids without a text of their own (control signs) are left out."""
        if self._spelt is None:
            self._spelt = [(name or "").replace(SPACE, " ").encode() for name in self.names]
            self._spelt[self.bytes_from:self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        return b"".join(map(self._spelt.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file that has byte pieces.

    Unigram models bring log probabilities as scores. Merge-based ones list
    their pieces by rank, with whole numbers as scores; there the rank becomes
    a log probability by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    single = [i for i in ids if model.is_byte(i)]
    if len(single) != 256 or [model.id_to_piece(i) for i in single] != [f"<0x{b:02X}>" for b in range(256)]:
        raise ValueError(f"{path} has no byte pieces")
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(score == int(score) for score in scores.values()):
        total = sum(1 / (2 + rank) for rank in range(len(plain)))
        scores = {i: -math.log((2 + rank) * total) for rank, i in enumerate(plain)}
    return Pieces([model.id_to_piece(i) if i in scores else None for i in ids], [scores.get(i, 0.0) for i in ids], single[0])


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every whole text; none for null and empty texts."""
    @F.pandas_udf("array<int>")
    def ids(column: pd.Series) -> pd.Series:
        return pd.Series([pieces.encode(text) for text in column])

    return texts(docs, id_col, text_col).select("doc_id", ids("text").alias("piece_ids"))


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``text``, decoded from ``piece_ids``."""
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([pieces.decode(ids) for ids in column], dtype=object)

    return encoded.withColumn("text", text("piece_ids"))


def encode_and_decode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``piece_ids`` and the ``text`` decoded from them, with each text encoded once.

    ``decode`` after ``encode`` gives the same rows, but Spark merges the two
    steps and then encodes for each of both columns.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = [pieces.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                    pa.array([pieces.decode(i) for i in ids], pa.string())], ["doc_id", "piece_ids", "text"])

    rows = texts(docs, id_col, text_col)
    schema = StructType([rows.schema["doc_id"], StructField("piece_ids", ArrayType(IntegerType())), StructField("text", StringType())])
    return rows.mapInArrow(both, schema)
