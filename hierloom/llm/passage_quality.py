"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded by a small network
from what its characters look like; a gated attention learns, from labels of
whole documents alone, which passages decide, and the weighted sum of the
passage codes gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.samples import balanced_sample
from hierloom.llm.tables import texts

PASSAGE_BYTES = 512
BYTES_AT_ONCE = PASSAGE_BYTES << 11
LAGS = 24
# Character classes: a class for each ASCII character that is no letter or digit, and one each for
# digits, capitals, small letters and parts of other characters.
CLASS_OF = np.array([0 if chr(c).islower() and c < 128 else 1 if chr(c).isupper() and c < 128 else 2 if chr(c).isdigit() and c < 128
                     else 3 if c >= 128 else 4 if c < 32 and c != 10 else 5 for c in range(256)], np.uint8)
MARKS = [c for c in range(128) if CLASS_OF[c] == 5]
CLASS_OF[MARKS] = np.arange(5, 5 + len(MARKS))
CLASSES = 5 + len(MARKS)
FEATURES = CLASSES + LAGS + 1


def passages(text: str) -> np.ndarray:
    """A row of features for each passage of ``PASSAGE_BYTES``; a single row of an empty text.

    Features are the shares of each character class, the share of characters
    that recur at each distance up to ``LAGS`` (repeated words), and the
    length.
    """
    data, found = np.frombuffer(text.encode(), np.uint8), []
    for start in range(0, max(1, len(data)), BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE]
        count = max(1, -(-len(part) // PASSAGE_BYTES))
        of = np.arange(len(part)) // PASSAGE_BYTES
        sizes = np.maximum(np.bincount(of, minlength=count), 1)[:, None]
        classes = np.bincount(of * CLASSES + CLASS_OF[part], minlength=count * CLASSES).reshape(count, CLASSES)
        repeats = np.stack([np.bincount(of[lag:][part[lag:] == part[:-lag]], minlength=count)
                            for lag in range(1, LAGS + 1)], axis=1)
        length = np.log1p(np.bincount(of, minlength=count))[:, None] / 6
        found.append(np.hstack([np.sqrt(classes / sizes), repeats / sizes, length]))
    return np.concatenate(found).astype(np.float32)


@dataclass
class PassageModel:
    """Weights by name; ``mean`` and ``scale`` standardise the features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose passages begin at ``starts``, with all that led to them."""
        w, sizes = self.weights, np.diff(np.r_[starts, len(rows)])
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode0"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        weight = view * gate @ w["attend"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        whole = np.add.reduceat(code * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["out"] + w["out0"], -40, 40)))
        return {"x": x, "code": code, "view": view, "gate": gate, "weight": weight, "whole": whole, "score": score}

    def score(self, text: str) -> float:
        return float(self.forward(passages(text), np.array([0]))["score"][0])


def train(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, steps: int = 600, batch: int = 256,
          rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> PassageModel:
    """Fit all weights together by Adam on bags of passage features and labels of whole bags."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode0": (width,), "view": (width, width), "gate": (width, width),
              "attend": (width,), "out": (width,), "out0": (1,)}
    weights = {name: rng.normal(0, shape[0] ** -0.5, shape) * (name[-1] != "0") for name, shape in shapes.items()}
    every = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    model = PassageModel(weights, every.mean(axis=0), every.std(axis=0) + 0.02)
    first, second = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1 if bags else 0):
        chosen = rng.integers(0, len(bags), batch)
        sizes = np.array([len(bags[i]) for i in chosen])
        s = model.forward(np.concatenate([bags[i] for i in chosen]), np.r_[0, np.cumsum(sizes)[:-1]])
        error = (s["score"] - labels[chosen]) / batch
        to_whole = np.repeat(error[:, None] * weights["out"], sizes, axis=0)
        gain = (to_whole * s["code"]).sum(axis=1)
        mean_gain = np.add.reduceat(gain * s["weight"], np.r_[0, np.cumsum(sizes)[:-1]])
        to_weight = (s["weight"] * (gain - np.repeat(mean_gain, sizes)))[:, None]
        to_view = to_weight * weights["attend"] * s["gate"] * (1 - s["view"] ** 2)
        to_gate = to_weight * weights["attend"] * s["view"] * s["gate"] * (1 - s["gate"])
        to_code = to_whole * s["weight"][:, None] + to_view @ weights["view"].T + to_gate @ weights["gate"].T
        to_code *= 1 - s["code"] ** 2
        slopes = {"encode": s["x"].T @ to_code, "encode0": to_code.sum(axis=0), "view": s["code"].T @ to_view,
                  "gate": s["code"].T @ to_gate, "attend": (to_weight * s["view"] * s["gate"]).sum(axis=0),
                  "out": s["whole"].T @ error, "out0": error.sum(keepdims=True)}
        for name, slope in slopes.items():
            slope = slope + decay * weights[name]
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope ** 2 - second[name])
            weights[name] -= rate * first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        per_class: int = 2000) -> PassageModel:
    """Train on a sample of at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; others are
    ignored). The sample is balanced, so a score of 0.5 means that both
    classes are equally likely where they are equally common.
    """
    @F.pandas_udf("array<float>")
    def features(column: pd.Series) -> pd.Series:
        return pd.Series([passages(text).ravel() for text in column])

    sample = balanced_sample(docs, labels, id_col, text_col, label_col, per_class)
    found = sample.select("label", features("text").alias("rows")).toArrow()
    rows = found["rows"].combine_chunks()
    return train([rows[i].values.to_numpy().reshape(-1, FEATURES) for i in range(found.num_rows)],
                 found["label"].to_numpy())


def score(docs: DataFrame, model: PassageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text; null texts score as empty ones."""
    @F.pandas_udf("double")
    def scores(column: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in column], dtype="float64")

    return texts(docs, id_col, text_col).select("doc_id", scores("text").alias("score"))
