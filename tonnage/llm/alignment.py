"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes, so their tokens are ranges that end at known places. The shorter
list of ends is looked up in the longer one: from where an end should be, steps of doubling length bracket
it, and halving finds its rank. Ends in both lists cut the tokens into groups, the smallest pieces that either
tokenizer can replace by the other's. The ranks of neighbouring ends differ by the number of tokens in between, so they also give
every pair of tokens that overlap (a link).

No token goes on over a space behind another character, so texts are cut there. Words repeat: each distinct one is
encoded and aligned once, many together, and those of a text are put together by number. Workers keep the words they have met, up to a bounded number.

How well two ids stand for each other shows in how many texts link them. ``with_link_counts`` looks that up for all
links: the most frequent pairs, a fixed number, are sent to every worker; all other pairs are joined.

The first tokenizer is a byte-level ``tokenizers`` file and reads a space and the text; the second is a ``sentencepiece``
model, which adds that space itself. Null and empty texts have no tokens, nor do texts that a tokenizer doesn't
spell back. Rows that repeat an id count as texts of their own; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .caches import keep, release_others
from .staging import staged

# Characters aligned together.
GROUP_CHARS = 1_000_000
# A space and all up to the next one that has no white space before it.
_WORDS = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?)*+")
# Words kept by one worker (about 400 bytes each), and the longest word worth keeping.
MAX_WORDS, MAX_WORD_CHARS = 200_000, 100
# Words that a tokenizer gets as one text.
RUN_WORDS = 200
# Pairs of ids that every worker knows; 12 bytes each.
FREQUENT_PAIRS = 1 << 20


def ranks(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each number in ``shorter``, how many in ``longer`` are not above it (both ascend)."""
    bounded = np.append(longer, np.iinfo("i8").max)
    low = high = guess = np.arange(len(shorter)) * len(longer) // max(1, len(shorter))
    step = 1
    while (far := (low > 0) & (bounded[low - 1] > shorter)).any():
        low, step = np.where(far, np.maximum(guess - step, 0), low), 2 * step
    step = 1
    while (far := bounded[high] <= shorter).any():
        high, step = np.where(far, np.minimum(guess + step, len(longer)), high), 2 * step
    while (low < high).any():
        middle = (low + high) // 2
        right = bounded[middle] <= shorter
        low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
    return low


def overlaps(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where both lists end together (counts of ``ends`` and of ``others`` up to there), and all
    overlapping ranges (numbers in ``ends`` and in ``others``). ``ends`` is the shorter list."""
    rank = ranks(ends, others)
    common = (rank > 0) & (others[rank - 1] == ends)
    first = np.append(0, rank[:-1])
    count = rank - common + 1 - first
    own = np.repeat(np.arange(len(ends)), count)
    other = np.arange(len(own)) - np.repeat(count.cumsum() - count - first, count)
    return np.flatnonzero(common) + 1, rank[common], own, other


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable characters stand for
    themselves, the other bytes for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, one behind the other."""
    return values[np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)]


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and the alignment of the words met so far.

    Use :func:`tokenizer_pair`, which keeps the words over the tasks of a worker.
    """

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first, self._second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._first.encode_special_tokens = True
        byte_of, vocabulary = _byte_of(), self._first.get_vocab()
        spelled = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode() for token, i in vocabulary.items()}
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._bytes = (
            [spelled.get(i, b"") for i in range(max(vocabulary.values()) + 1)],
            [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        )
        self._lengths = [np.array([len(b) for b in spelling]) for spelling in self._bytes]
        # Each id with the mark behind it: more of the same tokenizer, the other one, the next group.
        self._written = [f"{i}{mark}" for i in range(max(map(len, self._bytes))) for mark in ",|;"]
        with open(first, encoding="utf-8") as f:
            spec = json.load(f)
        cutter = spec["pre_tokenizer"] or {}
        apart = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not spec["normalizer"]
        # Tokenizers that may join characters over a space get whole texts.
        self._cut = _WORDS.findall if apart and not any(re.search("[^▁]▁", p) for p in pieces) else lambda text: [text]
        # Of each word by number: its groups as text; whether both tokenizers spell it back, and how many tokens of
        # each, groups and links it has; and its links behind those of the words before.
        self._numbers: dict[str, int] = {}
        self._groups: list[str] = []
        self._counts, self._links = np.zeros((0, 5), "i8"), np.zeros(0, "i8")

    def _encode(self, runs: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Each run of words with the ids of both tokenizers, which have none for a word that isn't spelled back.
        If a run isn't, each of its words is tried alone."""
        texts = list(map("".join, runs))
        encoded = self._first.encode_batch_fast(texts, add_special_tokens=False)
        for run, text, a, b in zip(runs, texts, encoded, self._second.encode([t[1:] for t in texts], num_threads=1)):
            ids, data = (a.ids, b), text.encode()
            if all(b"".join(map(spelling.__getitem__, i)) == data for spelling, i in zip(self._bytes, ids)):
                yield run, *ids
            elif len(run) > 1:
                yield from self._encode([[w] for w in run])
            else:
                yield run, [], []

    def _learn(self, words: list[str]) -> None:
        """Encode and align new words, each with a space in front."""
        kinds: tuple[list[str], list[str], list[str]] = ([], [], [])
        for word in words:
            # White space at the end may belong to what follows. Long words come last, as they aren't kept.
            kinds[2 if len(word) > MAX_WORD_CHARS else word[-1].isspace() or "▁" in word].append(word)
        runs = [kinds[0][i : i + RUN_WORDS] for i in range(0, len(kinds[0]), RUN_WORDS)] + [[w] for w in kinds[1] + kinds[2]]
        if not runs:
            return
        encoded = list(self._encode(runs))
        words = kinds[0] + kinds[1] + kinds[2]
        same = np.concatenate([np.full(len(run), len(ids) > 0) for run, ids, _ in encoded])
        ends = (np.fromiter((len(w.encode()) for w in words), "i8", len(words)) * same).cumsum()
        a, b = (np.fromiter(chain.from_iterable(x[i] for x in encoded), "i8") for i in (1, 2))
        until_a, until_b = (np.searchsorted(lengths[ids].cumsum(), ends, "right") for lengths, ids in zip(self._lengths, (a, b)))
        cut, written, link_a, links = self._align(a, b)
        # Every word ends a group, and links come in the order of the tokens.
        until = [until_a, until_b, np.searchsorted(cut, until_a, "right"), np.searchsorted(link_a, until_a)]
        stops = (until_a + until_b).tolist()
        self._numbers.update(zip(words, range(len(self._groups), len(self._groups) + len(words))))
        self._groups += ["".join(written[i:j])[:-1] for i, j in zip([0, *stops], stops)]
        self._counts = np.concatenate([self._counts, np.stack([same, *(np.diff(u, prepend=0) for u in until)], 1)])
        self._links = np.concatenate([self._links, links])

    def _align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Where groups end in ``a``, all ids as text in the order of the groups, and the links: their places in ``a``,
        and their pairs of ids in one number each."""
        ends_a, ends_b = (lengths[ids].cumsum() for lengths, ids in zip(self._lengths, (a, b)))
        if len(a) <= len(b):
            cut_a, cut_b, link_a, link_b = overlaps(ends_a, ends_b)
        else:
            cut_b, cut_a, link_b, link_a = overlaps(ends_b, ends_a)
        start_b = np.append(0, cut_b)[:-1]
        written = np.empty(len(a) + len(b), "i8")
        written[np.arange(len(a)) + np.repeat(start_b, np.diff(cut_a, prepend=0))] = 3 * a
        written[np.arange(len(b)) + np.repeat(cut_a, cut_b - start_b)] = 3 * b
        written[cut_a + start_b - 1] += 1
        written[cut_a + cut_b - 1] += 2
        return cut_a, list(map(self._written.__getitem__, written.tolist())), link_a, a[link_a] * len(self._bytes[1]) + b[link_b]

    def _numbered(self, parts: list[list[str]]) -> np.ndarray:
        """The numbers of the words of all texts."""
        self._learn([w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in self._numbers])
        return np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(parts)), "i8")

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: its numbers of tokens of both, groups and links; its groups as text; and the number of its
        distinct links. Then their ids of both tokenizers and how often each occurs."""
        known = len(self._groups)
        parts = [self._cut(f" {t}") if t else [] for t in texts]
        numbers = self._numbered(parts)
        owner = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        if wrong := np.unique(owner[self._counts[numbers, 0] == 0]).tolist():
            # Only the whole text tells whether it is spelled back.
            for i in wrong:
                parts[i] = [f" {texts[i]}"]
            numbers = self._numbered(parts)
            owner = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        found = self._counts[numbers, 1:]
        sums = np.concatenate([np.zeros((1, 4), "i8"), found.cumsum(0)])
        until = np.searchsorted(owner, np.arange(len(texts) + 1))
        n_links = self._counts[:, 4]
        links = _gathered(self._links, (n_links.cumsum() - n_links)[numbers], found[:, 3])
        # One number for a text and a pair of ids.
        size = len(self._bytes[0]) * len(self._bytes[1])
        codes, times = np.unique(np.repeat(owner, found[:, 3]) * size + links, return_counts=True)
        held, (link_a, link_b) = codes // size, np.divmod(codes % size, len(self._bytes[1]))
        ends = until.tolist()
        every = list(map(self._groups.__getitem__, numbers.tolist()))
        groups = [";".join(every[i:j]) for i, j in zip(ends, ends[1:])]
        self._forget(known)
        return np.diff(sums[until], axis=0), groups, np.bincount(held, minlength=len(texts)), link_a, link_b, times

    def _forget(self, known: int) -> None:
        """Let go of long words and of those beyond the limit; the first ``known`` stay."""
        new = list(islice(self._numbers, known, None))
        kept = sum(1 for _ in takewhile(lambda w: len(w) <= MAX_WORD_CHARS, new[: MAX_WORDS - known]))
        for word in new[kept:]:
            del self._numbers[word]
        del self._groups[known + kept :]
        self._counts = self._counts[: known + kept]
        self._links = self._links[: self._counts[:, 4].sum()]


@lru_cache(maxsize=1)
def _pair(first: str, second: str) -> TokenizerPair:
    return TokenizerPair(first, second)


def tokenizer_pair(first: str, second: str) -> TokenizerPair:
    """The worker's pair of tokenizers."""
    release_others("alignment")
    keep("alignment", _pair.cache_clear)
    return _pair(first, second)


def aligned_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The alignment of every text.

    Columns: the id; ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, the ids of both tokenizers as
    ``a1,a2|b1;a3|b2,b3`` (empty without tokens); and the distinct linked ids ``link_a``, ``link_b`` with ``link_n``, how often each pair is linked.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b", "link_n"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(first, second)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            sizes = np.array(list(map(len, texts)))
            part = (sizes.cumsum() - sizes) // GROUP_CHARS
            starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(part)]):
                counts, groups, n, *links = pair.align(texts[start:end])
                ends = pa.array(np.append(0, n.cumsum()).astype("i4"))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype("i4"))) for x in links]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *map(pa.array, counts.T.copy()), pa.array(groups, pa.string()), *lists], [id_col, *names])

    schema = f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, link_a array<int>, link_b array<int>, link_n array<int>"
    return docs.select(id_col, text_col).mapInArrow(align, schema)


def with_link_counts(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` (with ``link_a``, ``link_b``, ``link_n``) with what the links of each text count in all texts.

    A pair of ids counts the texts that link it. ``count_sum`` adds this up over a text's links; ``n_best`` is the
    number of its links whose pair counts most for its first id. The link columns are left out.
    """
    kept = [c for c in aligned.columns if not c.startswith("link_")]
    rows = staged(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"), "link_a", "link_b", "link_n"), "alignment")
    pairs = rows.select(F.explode(F.zip_with("link_a", "link_b", lambda a, b: a.cast("long") * 2**32 + b)).alias("pair"))
    counted = staged(pairs.groupBy("pair").agg(F.count("*").alias("n")), "alignment")
    first = F.shiftright("pair", 32).cast("int")
    # At most as many rows as the first tokenizer has ids.
    most = counted.groupBy(first.alias("id")).agg(F.max("n").alias("most"))
    counted = staged(counted.join(F.broadcast(most), first == F.col("id")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "alignment")
    known = counted.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    known = [known.column(c).to_numpy() for c in ("pair", "n", "best")]
    shared = rows.sparkSession.sparkContext.broadcast((known[0], known[1].astype("i8"), known[2].astype(bool)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            lists = [batch.column(c) for c in ("link_a", "link_b", "link_n")]
            a, b, times = (x.flatten().to_numpy().astype("i8") for x in lists)
            asked = a << 32 | b
            owner = np.repeat(np.arange(len(batch)), lists[0].value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pair, asked), max(0, len(pair) - 1))
            there = pair[at] == asked if len(pair) else np.zeros(len(asked), bool)
            at, held, rest = at[there], owner[there], ~there
            # Sums of whole numbers, exact as long as they stay below 2 ** 53.
            sums = [np.bincount(held, times[there] * x[at], len(batch)).astype("i8") for x in (best, n)]
            ends = np.append(0, np.bincount(owner[rest], minlength=len(batch)).cumsum()).astype("i4")
            left = [pa.ListArray.from_arrays(ends, pa.array(x[rest])) for x in (asked, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("kept"), *map(pa.array, sums), *left], ["row", "kept", "n_best", "count_sum", "pairs", "times"])

    fields = f"row long, kept {rows.schema['kept'].dataType.simpleString()}, n_best long, count_sum long, pairs array<long>, times array<long>"
    found = staged(rows.mapInArrow(look_up, fields), "alignment")
    rare = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    more = rare.join(counted, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")
    )
    total = [(F.col(c) + F.coalesce(more_c, F.lit(0))).alias(c) for c, more_c in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    return found.join(more, "row", "left").select("kept.*", *total)
