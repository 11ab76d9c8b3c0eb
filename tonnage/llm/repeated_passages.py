"""Removal of byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes covers it that also starts somewhere else, in the same
text or in another; strings never reach over the end of a text. Whether two suffixes agree in their
first ``length`` bytes is all that counts, so fingerprints of their beginnings stand for them. They are dealt
into buckets, and one bucket is sorted at a time (``_meet``). Three turns keep the buckets few:

1. Positions whose remainder by ``PERIOD`` is in a difference cover are sampled (one in eleven). Any two
   positions, moved on by some common distance below ``PERIOD``, are both in the sample; so where a string
   repeats, a sampled suffix in it repeats in at least ``length - PERIOD + 1`` bytes.
2. Those samples are compared in ``length + PERIOD - 1`` bytes. Where so long a string repeats, all of it goes,
   and only its first occurrence takes part in the last turn. So long ties are settled by their samples.
3. Other suffixes less than ``PERIOD`` before a sample of the first turn are compared in ``length`` bytes. Most of them
   occur once, which half a fingerprint mostly tells, so only those that share it send a whole one.

The work is one query over one shuffle of the compressed texts. They move in blocks of many texts, and what a bucket finds
in a block is one row, so a turn passes on at most blocks times buckets of them. A position counts from the start of its block;
it is held doubled, plus one where its fingerprint isn't the first of its kind. Null texts count as empty. Texts shorter than ``length``
bytes stay as they are. Rows without an id, or that repeat one, are read as separate texts, each with a row
of the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 200
# Every remainder by PERIOD is a difference of two members of COVER.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
# Two primes below 2**31 with a base each, so that products fit in 64 bits.
FIELDS = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 742_938_285))
_BYTES = np.random.default_rng(7).integers(1, 2**31 - 19, (len(FIELDS), 256)).astype("u8")
# Fingerprints that a task holds before it deals them out, and about as many that a bucket gets in the first turn.
HELD = 2_000_000
# Bytes of the texts that move together; a longer text moves alone.
BLOCK = 4_000_000


@cache
def _powers(base: int, prime: int, exponent: int) -> np.ndarray:
    """Powers of ``base`` from 0 up to ``2 ** exponent``."""
    out = np.ones(2**exponent + 1, "u8")
    done = 1
    while done < len(out):
        more = min(done, len(out) - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out


class Fingerprints:
    """62-bit fingerprints of the substrings of a text: their polynomials in two prime fields.

    Polynomials modulo a power of two would be cheaper, but texts with a regular pattern make those collide.
    """

    def __init__(self, data: bytes):
        text, self._fields = np.frombuffer(data, "u1"), []
        exponent = max(16, len(text).bit_length())
        for (prime, base), values in zip(FIELDS, _BYTES):
            terms = values[text] * _powers(base, prime, exponent)[: len(text)] % np.uint64(prime)
            sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(terms, dtype="u8")])
            self._fields.append((np.uint64(prime), sums, _powers(pow(base, -1, prime), prime, exponent)))

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        out = np.zeros(len(starts), "u8")
        for prime, sums, back in self._fields:
            out = out << np.uint64(31) | (sums[starts + length] - sums[starts]) % prime * back[starts] % prime
        return out.astype("i8")


def sampled(n: int, length: int) -> np.ndarray:
    """Positions in the difference cover from which ``length - PERIOD + 1`` bytes follow."""
    at = (np.arange(0, n + PERIOD, PERIOD)[:, None] + np.array(COVER)[None, :]).ravel()
    return at[at + length - PERIOD + 1 <= n] if n >= length else at[:0]


def starts_before(samples: np.ndarray, n: int, length: int) -> np.ndarray:
    """Positions less than ``PERIOD`` before a sample, from which ``length`` bytes follow."""
    change = np.zeros(n + 2, "i4")
    np.add.at(change, np.maximum(samples - PERIOD + 1, 0), 1)
    np.add.at(change, samples + 1, -1)
    return np.flatnonzero(change.cumsum()[: max(0, n - length + 1)] > 0)


def _squeezed(data: bytes) -> bytes:
    """``data`` compressed, with its length in front."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd").compress(data, asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _planes(values: np.ndarray) -> bytes:
    """Differences of neighbours, all first bytes before all second bytes and so on, which compresses well."""
    return _squeezed(np.diff(values, prepend=values.dtype.type(0)).view("u1").reshape(-1, values.itemsize).T.tobytes())


def _values(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(_restored(planes), "u1").reshape(size, -1).T.copy().view(kind).ravel(), dtype=kind)


def _compressed(texts: DataFrame) -> DataFrame:
    """``row, data, sizes, ids`` of ``data, id``: blocks of texts, compressed together, and a number for each block."""

    def block(texts: list[bytes], ids: list) -> pa.RecordBatch:
        columns = [pa.array([_squeezed(b"".join(texts))], pa.binary()), pa.array([list(map(len, texts))], pa.list_(pa.int32())), pa.array([ids], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["data", "sizes", "ids"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, size = [], [], 0
        for batch in batches:
            for data, id_ in zip(*batch.columns):
                data = data.as_py()
                # Empty texts take room, too.
                more = len(data) + 16
                if held and size + more > BLOCK:
                    yield block(held, ids)
                    held, ids, size = [], [], 0
                held.append(data)
                ids.append(id_.as_py())
                size += more
        if held:
            yield block(held, ids)

    # Numbered afterwards, as a number that can't be null lets all joins read the same shuffled texts.
    return texts.mapInArrow(pack, "data binary, sizes array<int>, ids array<long>").select(F.monotonically_increasing_id().alias("row"), "data", "sizes", "ids")


def _unpacked(data: pa.Scalar, sizes: pa.Scalar, found: Iterable[pa.Scalar]) -> Iterator[tuple]:
    """The start of each text in a block, the text, and what was found in it, counted from its start."""
    data, sizes = _restored(data.as_py()), sizes.values.to_numpy().astype("i8")
    starts, parts = sizes.cumsum() - sizes, []
    for f in found:
        places = np.sort(np.concatenate([np.zeros(0, "i8"), *(_values(part, "i8") for part in f.as_py() or [])]))
        cuts = np.searchsorted(places, 2 * starts[1:])
        places -= 2 * np.repeat(starts, np.diff(cuts, prepend=0, append=len(places)))
        parts.append(np.split(places, cuts))
    for start, size, *places in zip(starts.tolist(), sizes.tolist(), *parts):
        yield start, data[start : start + size], *places


def _dealt(texts: DataFrame, choose: Callable, buckets: int, kind: str) -> DataFrame:
    """The fingerprints that ``choose`` makes of each text (in blocks with what they were found to repeat), as one row for each bucket and about ``HELD`` fingerprints.

    Of equal fingerprints among those, the first goes to their bucket. All of them are known to repeat, and go
    without the fingerprint to a bucket that depends on the block. So no bucket gets a frequent string more
    than once a row.
    """
    columns = ["bucket", "settled", "prints", "rows", "at"]

    def deal(held: list) -> Iterator[pa.RecordBatch]:
        held.sort(key=lambda x: x[0])
        rows = np.repeat(np.array([x[0] for x in held], "i8"), [len(x[1]) for x in held])
        at, prints = np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held])
        order = np.argsort(prints, kind="stable")
        same = prints[order][1:] == prints[order][:-1]
        later, repeated = np.zeros(len(at), bool), np.zeros(len(at), bool)
        later[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        repeated |= later
        out = []
        for settled, chosen in ((False, np.flatnonzero(~later)), (True, np.flatnonzero(repeated))):
            # Blocks are numbered from a multiple of 2 ** 33 in each partition.
            to = ((rows[chosen] + (rows[chosen] >> 33)).astype("u8") if settled else prints[chosen] >> np.uint64(40)) % np.uint64(buckets)
            chosen = chosen[np.argsort(to, kind="stable")]
            ends = np.bincount(to.astype("i8"), minlength=buckets).cumsum()
            for bucket, part in enumerate(np.split(chosen, ends[:-1])):
                if len(part):
                    out.append((bucket, settled, b"" if settled else prints[part].astype(kind).tobytes(), _planes(rows[part]), _planes(2 * at[part] + later[part])))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()))], columns)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for row, data, sizes, _, *found in zip(*batch.columns):
                for start, text, *places in _unpacked(data, sizes, found):
                    at, length = choose(len(text), *places)
                    if len(at):
                        held.append((row.as_py(), start + at, Fingerprints(text).of(at, length).view("u8")))
                        n += len(at)
                    if n >= HELD:
                        yield from deal(held)
                        held, n = [], 0
        if held:
            yield from deal(held)

    return texts.mapInArrow(read, "bucket int, settled boolean, prints binary, rows binary, at binary")


def _matches(dealt: DataFrame, kind: str) -> DataFrame:
    """``row, part``: the positions whose fingerprint occurs more than once, as one row for each bucket and block."""

    def sort(bucket: pa.Table) -> pa.Table:
        parts = [[], []]
        for settled, prints, rows, at in zip(*(bucket.column(c).to_pylist() for c in ("settled", "prints", "rows", "at"))):
            parts[settled].append((np.frombuffer(prints, kind), _values(rows, "i8"), _values(at, "i8")))
        rows, at = [x[1] for x in parts[True]], [x[2] for x in parts[True]]
        if parts[False]:
            prints, row, place = (np.concatenate(c) for c in zip(*parts[False]))
            order = np.lexsort((row, prints))
            prints, row, place = prints[order], row[order], place[order]
            same = np.concatenate([[False], prints[1:] == prints[:-1], [False]])
            twice = same[1:] | same[:-1]
            rows.append(row[twice])
            at.append((place | same[:-1])[twice])
        rows, at = np.concatenate(rows), np.concatenate(at)
        order = np.lexsort((at, rows))
        row, first = np.unique(rows[order], return_index=True)
        found = [_planes(part) for _, part in zip(row, np.split(at[order], first[1:]))]
        return pa.table({"row": pa.array(row), "part": pa.array(found, pa.binary())})

    return dealt.groupBy("bucket").applyInArrow(sort, "row long, part binary")


def _meet(dealt: DataFrame, kind: str) -> DataFrame:
    """``row, found``: all parts of each block."""
    return _matches(dealt, kind).groupBy("row").agg(F.collect_list("part").alias("found"))


def _places(found: np.ndarray) -> np.ndarray:
    return np.unique(found >> 1)


def _over(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` bytes lie in one of the strings of ``length`` bytes from ``starts``."""
    change = np.zeros(n + length + 1, "i4")
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return change.cumsum()[:n] > 0


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of its text in UTF-8, ``removed`` (start and end of each
    maximal run of removed bytes) and ``kept``, the other bytes in order. ``length`` is at least ``PERIOD``."""
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    n_bytes = docs.agg(F.sum(F.octet_length(data))).first()[0] or 0
    buckets = 1 + n_bytes * len(COVER) // PERIOD // HELD
    # Every turn reads the same shuffled texts, so all columns stay in each of them.
    texts = _compressed(docs.select(data.alias("data"), F.col(id_col).cast("long").alias("id"))).repartition("row")
    short, long = length - PERIOD + 1, length + PERIOD - 1

    def in_cover(n: int) -> tuple[np.ndarray, int]:
        return sampled(n, length), short

    def in_full(n: int, near: np.ndarray) -> tuple[np.ndarray, int]:
        near = _places(near)
        return near[near + long <= n], long

    def at_edges(n: int, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, int]:
        starts = starts_before(_places(near), n, length)
        return starts[~_over(far[far & 1 == 1] >> 1, PERIOD, n)[starts]], length

    def in_doubt(n: int, shared: np.ndarray) -> tuple[np.ndarray, int]:
        return _places(shared), length

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, sizes, ids, *found in zip(*batch.columns):
                spans, kept = [], []
                for _, text, far, exact in _unpacked(data, sizes, found):
                    gone = _over(_places(far), long, len(text)) | _over(_places(exact), length, len(text))
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                    kept.append(np.frombuffer(text, "u1")[~gone].tobytes())
                yield pa.RecordBatch.from_arrays([ids.values, sizes.values.cast(pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    near = _meet(_dealt(texts, in_cover, buckets, "u4"), "u4").withColumnRenamed("found", "near")
    some = texts.join(near.hint("shuffle_hash"), "row")
    far = _meet(_dealt(some, in_full, buckets, "u8"), "u8").withColumnRenamed("found", "far")
    shared = _meet(_dealt(some.join(far.hint("shuffle_hash"), "row", "left"), at_edges, buckets, "u4"), "u4").withColumnRenamed("found", "shared")
    exact = _meet(_dealt(texts.join(shared.hint("shuffle_hash"), "row"), in_doubt, buckets, "u8"), "u8").withColumnRenamed("found", "exact")
    all_texts = texts.join(far.hint("shuffle_hash"), "row", "left").join(exact.hint("shuffle_hash"), "row", "left")
    return all_texts.mapInArrow(cut, "id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary").withColumnRenamed("id", id_col)
