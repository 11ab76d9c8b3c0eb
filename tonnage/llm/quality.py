"""Text quality by a linear classifier on n-grams scaled by naive Bayes ratios.

Features are indicators of the n-grams that occur in a text: one and two words, and one to three word
shapes (case, digits, the marks themselves, and whether a word repeats the one before it).
Each indicator is scaled by the log ratio of its smoothed frequencies in good and in bad
texts. On these a linear model with hinge loss is fitted by dual coordinate descent. A sigmoid,
fitted on texts that the model hadn't seen, turns its margin into a probability.

The model is fitted on the driver from at most ``max_rows`` labelled texts, chosen by hash; texts are
scored whole, where they are read. Null texts count as empty; an empty text gets the score of a text
without features. Rows with a null label or id aren't learned from. Without labels of both kinds every
text gets the share of good labels as its score. Rows that repeat an id are scored each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .caches import keep

# Most labelled texts that a model is fitted on.
MAX_ROWS = 8000
# Hashed n-grams.
N_FEATURES = 1 << 18
PASSES = 12
COST = 1.0
# Score from which on a text counts as good.
THRESHOLD = 0.7
_TOKEN = re.compile(r"\w+|[^\w\s]+")
# Tokens whose hashes one worker keeps.
MAX_TOKENS = 400_000
_REPEAT = np.int64(crc32(b"repeat"))
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], "i8")


def _shape(token: str) -> str:
    if not token[0].isalnum():
        return token[:4]
    if token.isdigit():
        return "9"
    if token.isupper():
        return "A" if len(token) > 1 else "I"
    return "Aa" if token[0].isupper() else "a"


class _Hashes(dict):
    """Hashes of a token in lower case and of its shape, by token."""

    def __missing__(self, token: str) -> tuple[int, int]:
        found = crc32(token.lower().encode("utf-8", "replace")), crc32(_shape(token).encode("utf-8", "replace"))
        if not self:
            keep("quality", self.clear)
        if len(self) < MAX_TOKENS:
            self[token] = found
        return found


_hashes = _Hashes()


def features(text: str) -> np.ndarray:
    """The distinct hashed n-grams of a text."""
    tokens = _TOKEN.findall(text)
    if not tokens:
        return np.zeros(0, "i4")
    both = np.array([_hashes[t] for t in tokens], "i8")
    words, shapes = both[:, 0], both[:, 1].copy()
    shapes[1:][words[1:] == words[:-1]] = _REPEAT
    a, b, c = _MULTIPLIERS
    grams = [words * a, shapes * b + 1]
    grams += [words[:-1] * a + words[1:] * b + 2, shapes[:-1] * a + shapes[1:] * b + 3, shapes[:-2] * a + shapes[1:-1] * b + shapes[2:] * c + 4]
    mixed = np.concatenate(grams)
    seen = np.zeros(N_FEATURES, bool) if len(mixed) > 20_000 else None
    places = ((mixed ^ (mixed >> 29)) * a >> 20) & (N_FEATURES - 1)
    if seen is None:
        return np.unique(places).astype("i4")
    seen[places] = True
    return np.flatnonzero(seen).astype("i4")


def log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share among good and among bad texts."""
    counts = np.ones((2, N_FEATURES))
    for row, is_good in zip(rows, good):
        counts[0 if is_good else 1, row] += 1
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = COST, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model on indicators times ``scale``, by dual
    coordinate descent. Rows have unit length, so long texts don't outweigh short ones. The scaled values
    take twice the memory of the indicators, so those of one row are made at a time."""
    sign = np.where(good, 1.0, -1.0)
    lengths = [max(1e-9, np.sqrt((scale[r] ** 2).sum())) for r in rows]
    weights, bias, dual = np.zeros(N_FEATURES), 0.0, np.zeros(len(rows))
    # The rarer label costs more, so that both count alike.
    limit = cost * np.where(good, len(rows) / 2 / max(1, good.sum()), len(rows) / 2 / max(1, (~good).sum()))
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            values = scale[rows[i]] / lengths[i]
            gradient = sign[i] * (weights[rows[i]] @ values + bias) - 1
            step = min(max(dual[i] - gradient / (2.0 if len(rows[i]) else 1.0), 0.0), limit[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * values
                bias += step * sign[i]
    return weights, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a good text given its margin (Newton's method on
    smoothed labels)."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
        at = at - np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return max(float(at[0]), 1e-3), float(at[1])


@dataclass
class QualityModel:
    """Weights of the normalised, scaled indicators, and the sigmoid over the margin."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, row: np.ndarray) -> float:
        scale = self.scale[row]
        margin = (self.weights[row] @ scale) / max(1e-9, np.sqrt((scale**2).sum())) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -35, 35))))


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """The model of feature rows and whether each is good."""
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(N_FEATURES, "f4"), np.zeros(N_FEATURES, "f4"), 0.0, 0.0, float(np.log(share / (1 - share))))
    fold = np.arange(len(rows)) % 3
    margins = np.zeros(len(rows))
    for k in range(3):
        seen = [r for r, f in zip(rows, fold) if f != k]
        scale = log_ratios(seen, good[fold != k])
        part = QualityModel(scale, *fit_hinge(seen, good[fold != k], scale), 1.0, 0.0)
        for i in np.flatnonzero(fold == k):
            s = scale[rows[i]]
            margins[i] = part.weights[rows[i]] @ s / max(1e-9, np.sqrt((s**2).sum())) + part.bias
    scale = log_ratios(rows, good)
    weights, bias = fit_hinge(rows, good, scale)
    return QualityModel(scale.astype("f4"), weights.astype("f4"), bias, *fit_sigmoid(margins, good))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_ROWS
) -> QualityModel:
    """The model of the texts in ``docs`` that ``labels`` marks as good (1) or bad (0)."""
    known = labels.select(F.col(id_col).alias("key"), (F.col(label_col) == 1).alias("good")).dropna()
    chosen = known.orderBy(F.xxhash64("key"), "key", "good").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "key")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py() or "").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["place", "good", "row"])

    found = texts.select(F.xxhash64("key").alias("place"), "good", "text").mapInArrow(read, "place long, good boolean, row binary")
    # Repeated rows could exceed the bound, hence the second limit.
    table = found.orderBy("place", "row").limit(max_rows).toArrow()
    return fit([np.frombuffer(r.as_buffer(), "i4") for r in table.column("row")], np.array(table.column("good").to_pylist(), bool))


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good, as ``score_col`` (replaced if it is there)."""
    columns = [c for c in docs.columns if c != score_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([shared.value.score(features(t)) for t in texts], dtype="float64")

    return rows.select("row.*", score("text").alias(score_col))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return quality_scores(rows, model).where(F.col("score") >= threshold).select("row.*")
