"""The language of a text by prediction by partial matching.

Each language has a tree of byte contexts: after up to three bytes, how often each byte followed in its
texts. A byte that is new in a context costs an escape to the next shorter one, where the bytes that the
longer one knows no longer count; at the end all 256 bytes are possible. With these counts frozen, the bits that a language needs for a text
are exact, and the language that needs the fewest is predicted.

All trees share their contexts: the most frequent ones, as many as ``MAX_CELLS`` allows. What a byte costs after a
context in every language is one row of a table, so a text is scored by looking up rows. Upper and lower case
count alike.

The trees are fitted on at most ``MAX_TEXTS`` texts of each language, chosen by a hash of their id; all texts are scored,
and scored whole. Rows without a language or a text teach nothing. A null text or one without a letter is
``UNKNOWN``, with a score of 0, as is every text if nothing was learned. Of equal languages the first by name wins. Rows that
repeat an id are scored each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Texts of a language that its tree is fitted on, and sequences of four bytes that are kept of them.
MAX_TEXTS = 1000
MAX_SEQUENCES = 1 << 17
ORDER = 3
# Costs in the table: contexts times known bytes times languages, four bytes each.
MAX_CELLS = 8_000_000
# Bytes scored at a time.
SLICE = 1 << 20
_START = b" " * ORDER


def _folded(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


@dataclass
class LanguageModel:
    """``symbols`` numbers the known bytes from 1, the others are 0; ``contexts`` holds for any three of
    them the longest known context; ``bits`` has a row for each context and byte and a column for each language."""

    names: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """The bits that each language needs for ``text``."""
        data, size = _START + _folded(text), int(self.symbols.max()) + 1
        out = np.zeros(len(self.names))
        for start in range(0, len(data) - ORDER, SLICE):
            s = self.symbols[np.frombuffer(data, "u1", min(SLICE + ORDER, len(data) - start), start)]
            context = self.contexts[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            out += self.bits[context * size + s[3:]].sum(axis=0, dtype="f8")
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and its probability, if all are equally likely before."""
        if not self.names or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.names[best], float(1 / np.exp2(bits[best] - bits).sum())


def _tree(counts: np.ndarray, parents: list[np.ndarray], levels: list[slice]) -> np.ndarray:
    """Bits of each symbol after each context in one language. ``counts``: contexts by symbols, the root first."""
    with np.errstate(divide="ignore", invalid="ignore"):
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        own, escape = -np.log2(counts / (total + kinds)), -np.log2(kinds / (total + kinds))
        # After an escape from the root, the bytes that it doesn't know are equally likely.
        beyond = np.full(counts.shape, np.log2(256 - kinds[0, 0]))
        bits = np.where(counts > 0, own, escape + beyond) if total[0, 0] else np.full(counts.shape, 8.0)
        for level, above in zip(levels[1:], parents[1:]):
            known, shorter = counts[level] > 0, counts[above]
            left = np.where(known, 0, shorter)
            n, k = left.sum(axis=1, keepdims=True), (left > 0).sum(axis=1, keepdims=True)
            further = np.where(k > 0, -np.log2(k / (n + k)), 0) + beyond[above]
            beyond[level] = np.where(left > 0, -np.log2(left / (n + k)), further)
            seen = np.where(known, own[level], escape[level] + beyond[level])
            bits[level] = np.where(total[level] > 0, seen, bits[above])
    return bits


def fit_trees(names: list[str], language: np.ndarray, sequences: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The model of ``sequences`` (four bytes each, the first one highest), with the number of their language and their counts."""
    if not names:
        return LanguageModel([], np.zeros(256, "i4"), np.zeros(1, "i4"), np.zeros((1, 0), "f4"))
    split = np.stack([sequences >> shift & 255 for shift in (24, 16, 8, 0)]).astype("i8")
    present = np.unique(split[3])
    symbols = np.zeros(256, "i4")
    symbols[present] = np.arange(1, len(present) + 1)
    size, split = len(present) + 1, symbols[split].astype("i8")
    # A context's key is its symbols as digits. Shorter ones come first and are at least as frequent, so that
    # the end of a chosen context is chosen, too.
    room = max(1, MAX_CELLS // (size * len(names)))
    keys = [np.zeros(len(counts), "i8"), split[2], split[1] * size + split[2], (split[0] * size + split[1]) * size + split[2]]
    found = [np.unique(k, return_inverse=True) for k in keys]
    totals = [np.bincount(inverse, counts, len(unique)) for unique, inverse in found]
    ranked = np.lexsort((np.repeat(range(len(keys)), [len(t) for t in totals]), -np.concatenate(totals)))[:room]
    chosen = np.zeros(sum(map(len, totals)), bool)
    chosen[ranked] = True
    numbers, first, offset, levels, parents, rows = [], 0, 0, [], [], []
    for order, ((unique, inverse), total) in enumerate(zip(found, totals)):
        kept = chosen[offset : offset + len(total)] | (order == 0)
        number = np.full(size**order, -1, "i4")
        number[unique[kept]] = first + np.arange(kept.sum())
        levels.append(slice(first, first + int(kept.sum())))
        parents.append(numbers[-1][unique[kept] % size ** (order - 1)] if order else np.zeros(1, "i4"))
        rows.append(number[unique][inverse])
        numbers.append(number)
        first, offset = levels[-1].stop, offset + len(total)
    bits = np.zeros((first * size, len(names)), "f4")
    for i in range(len(names)):
        dense = np.zeros(first * size)
        for row in rows:
            used = (language == i) & (row >= 0)
            dense += np.bincount(row[used] * size + split[3][used], counts[used], len(dense))
        bits[:, i] = _tree(dense.reshape(first, size), parents, levels).ravel()
    longest = np.zeros(1, "i4")
    for number in numbers[1:]:
        longest = np.where(number >= 0, number, np.tile(longest, size))
    return LanguageModel(names, symbols, longest, bits)


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", max_texts: int = MAX_TEXTS) -> LanguageModel:
    """The model of the languages in ``lang_col``."""
    known = docs.select(F.col(id_col).alias("key"), F.col(lang_col).alias("language"), F.col(text_col).alias("text")).dropna()
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key"))
    chosen = known.select("key", "language").withColumn("place", place).where(F.col("place") <= max_texts).select("key", "language").distinct()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(_START + _folded(text), "u1").astype("i8")
                found, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": [language] * len(found), "sequence": found, "n": n})

    counted = known.join(F.broadcast(chosen), ["key", "language"]).select("language", "text").mapInArrow(count, "language string, sequence long, n long")
    counted = counted.groupBy("language", "sequence").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "sequence"))
    table = counted.withColumn("place", place).where(F.col("place") <= MAX_SEQUENCES).orderBy("language", "sequence").drop("place").toArrow()
    languages = table.column("language").to_pylist()
    names = sorted(set(languages))
    numbers = {name: i for i, name in enumerate(names)}
    return fit_trees(names, np.array([numbers[x] for x in languages], "i8"), table.column("sequence").to_numpy(), table.column("n").to_numpy())


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its probability (columns of these names are replaced)."""
    columns = [c for c in docs.columns if c not in (lang_col, score_col)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])

    found = rows.withColumn("found", predict("text"))
    return found.select("row.*", F.col("found.language").alias(lang_col), F.col("found.score").alias(score_col))
