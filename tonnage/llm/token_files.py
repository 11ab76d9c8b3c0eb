"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1 the
next chunk of those ids that have one, and so on. A bitmap for each level says which ids continue, and a
directory holds the number of set bits before every 512th position. The position of an id on the next level is a
rank, so any id, or any range of ids, is read from a few byte ranges without decoding what lies
before it.

Layout (little-endian): magic, count of documents, count of ids, count of levels; document keys
(int64), a byte for each that is 1 where the key is null, end of each document in ids (uint64);
then for each level its length (uint64), chunks, bitmap and rank directory (uint64).

Null and empty texts are documents that hold the end marker alone. Documents are written in
ascending order of their ids, null ids last; rows that repeat an id follow each other in
no fixed order. An empty table gives no files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnage.session import new_run_dir

from .files import open_ranges, write_new
from .staging import staged
from .tokens import word_encoder

MAGIC = b"DACIDS01"
RANK_BITS = 512
# Ids in one file, and ids read back at a time.
FILE_IDS = 8_000_000
READ_IDS = 1_000_000
_FILES = "location string, partition int, number int, n_docs long, n_ids long"


def encode_ids(ids: np.ndarray, keys: list[int | None], ends: np.ndarray) -> list[bytes]:
    """The parts of a file that holds ``ids`` of documents ``keys`` ending at ``ends``."""
    levels: list[bytes] = []
    n, rest = 0, ids.astype("<u4")
    while len(rest) or not n:
        more = rest > 0xFF
        ranks = np.concatenate([[0], np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype="<u8").cumsum()]) if len(more) else np.zeros(1)
        levels += [len(rest).to_bytes(8, "little"), (rest & 0xFF).astype("u1").tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.astype("<u8").tobytes()]
        rest = rest[more] >> 8
        n += 1
    head = np.array([len(keys), len(ids), n], "<u8").tobytes()
    null = np.array([k is None for k in keys], "u1").tobytes()
    return [MAGIC, head, np.array([k or 0 for k in keys], "<i8").tobytes(), null, ends.astype("<u8").tobytes(), *levels]


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, location: str):
        self._file = open_ranges(location)
        if self._file.read_at(8, 0) != MAGIC:
            raise ValueError(f"{location} is not a file of token ids")
        n_docs, self.n_ids, n_levels = map(int, np.frombuffer(self._file.read_at(24, 8), "<u8"))
        null = np.frombuffer(self._file.read_at(n_docs, 32 + 8 * n_docs), "u1")
        self.keys = [None if x else int(k) for k, x in zip(np.frombuffer(self._file.read_at(8 * n_docs, 32), "<i8"), null)]
        self.ends = np.frombuffer(self._file.read_at(8 * n_docs, 32 + 9 * n_docs), "<u8").astype("i8")
        self._levels, at = [], 32 + 17 * n_docs
        for _ in range(n_levels):
            n = int.from_bytes(self._file.read_at(8, at), "little")
            chunks, bits = at + 8, at + 8 + n
            ranks = bits + (n + 7) // 8
            self._levels.append((chunks, bits, ranks))
            at = ranks + 8 * (-(-n // RANK_BITS) + 1)

    def _more(self, level: int, start: int, stop: int) -> np.ndarray:
        """The continuation bits from ``start`` to ``stop``."""
        first = start // 8
        data = np.frombuffer(self._file.read_at((stop + 7) // 8 - first, self._levels[level][1] + first), "u1")
        return np.unpackbits(data, bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)

    def _rank(self, level: int, at: int) -> int:
        """Ids before position ``at`` that continue on the next level."""
        block = at // RANK_BITS
        before = int.from_bytes(self._file.read_at(8, self._levels[level][2] + 8 * block), "little")
        return before + int(self._more(level, block * RANK_BITS, at).sum())

    def ids(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``."""
        out = np.frombuffer(self._file.read_at(stop - start, self._levels[level][0] + start), "u1").astype("<u4")
        more = self._more(level, start, stop)
        if more.any():
            above = self._rank(level, start)
            out[more] |= self.ids(above, above + int(more.sum()), level + 1) << 8
        return out

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's key, start and ids, read in ranges of about ``READ_IDS``."""
        done = 0
        while done < len(self.keys):
            first = int(self.ends[done - 1]) if done else 0
            last = max(done + 1, int(np.searchsorted(self.ends, first + READ_IDS, "right")))
            ids = self.ids(first, int(self.ends[last - 1]))
            start = first
            for i in range(done, last):
                yield self.keys[i], start, ids[start - first : int(self.ends[i]) - first]
                start = int(self.ends[i])
            done = last


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize ``docs`` into files under ``folder`` (a fresh one in the shared work folder by default).

    Returns one row per file: ``location``, ``n_docs``, ``n_ids`` and ``start``, the number of
    ids in the files before it.
    """
    folder, end = folder or new_run_dir(docs.sparkSession, "token-files"), end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        keys, parts, held, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(p) // 4 for p in parts], "i8")
            location = write_new(folder, ".dac", *encode_ids(np.frombuffer(b"".join(parts), "<u4"), keys, lengths.cumsum()))
            return pa.RecordBatch.from_pylist([{"location": location, "partition": partition, "number": number, "n_docs": len(keys), "n_ids": held}], schema)

        schema = pa.schema([("location", pa.string()), ("partition", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(t.as_py() or "" for t in batch.column(1))):
                keys.append(key)
                parts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= FILE_IDS:
                    yield flush()
                    keys, parts, held, number = [], [], 0, number + 1
        if keys:
            yield flush()

    key = F.col("key").asc_nulls_last()
    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    files = staged(texts.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(write, _FILES), "token-files")
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("location", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document in the files: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows: list[tuple] = []
                held = 0
                for key, start, ids in TokenFile(row["location"]).documents():
                    rows.append((key, row["start"] + start, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held >= READ_IDS:
                        yield _documents(rows, id_col)
                        rows, held = [], 0
                if rows:
                    yield _documents(rows, id_col)

    files = staged(files, "token-files")
    spread = files.repartitionByRange(max(1, files.count()), "start")  # a task for each file
    return spread.mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple], id_col: str) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [id_col, "start", "n_tokens", "ids"])
