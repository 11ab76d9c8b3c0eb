"""Packing documents into sequences of fixed length with a bounded number of open windows.

Each partition is packed on its own while it is read. A document is tokenized and ended by a
marker id. Full windows are cut from it directly; what remains goes to the open window with the
least sufficient room. If none has room, a new window is opened, or, when the fixed number is
open, the fullest one is filled up with the beginning of the piece and emitted. At the end the
open windows are merged, so that a partition leaves one window at most that isn't full. Those
rests are packed once more in groups of partitions.

Null and empty texts are documents that hold the end marker alone. Rows that repeat an id, or have none,
are packed as separate documents. An empty table gives no pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged
from .tokens import word_encoder

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
# Partitions whose last windows are packed together.
GROUP_PARTITIONS = 256
SCHEMA = "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, full boolean"
# Bytes of ids in one result batch.
BATCH_BYTES = 4_000_000


class Windows:
    """Open windows of one partition. A piece is ``(key, start, ids, doc_tokens)``; windows that are
    done come back as ``(room, pieces)``."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self._rooms: list[tuple[int, int]] = []
        self._pieces: dict[int, list] = {}
        self._next = 0

    def add(self, key, start: int, ids: bytes, total: int) -> Iterator[tuple[int, list]]:
        ids = memoryview(ids)  # cutting it copies nothing but the piece
        while ids:
            n = len(ids) // 4
            if n >= self.size:
                yield 0, [(key, start, bytes(ids[: 4 * self.size]), total)]
                start, ids = start + self.size, ids[4 * self.size :]
                continue
            at = bisect_left(self._rooms, (n, -1))
            if at == len(self._rooms) and len(self._rooms) < self.most:
                self._pieces[self._next] = []
                insort(self._rooms, (self.size, self._next))
                self._next += 1
                at = len(self._rooms) - 1
            at = at if at < len(self._rooms) else 0  # no room anywhere: fill up the fullest
            room, window = self._rooms.pop(at)
            taken = min(n, room)
            self._pieces[window].append((key, start, bytes(ids[: 4 * taken]), total))
            start, ids = start + taken, ids[4 * taken :]
            if room > taken:
                insort(self._rooms, (room - taken, window))
            else:
                yield 0, self._pieces.pop(window)

    def merge(self) -> Iterator[tuple[int, list]]:
        """Pours the emptiest windows into the fullest until one at most isn't full."""
        while len(self._rooms) > 1:
            _, window = self._rooms.pop()
            self.most = len(self._rooms)
            for piece in self._pieces.pop(window):
                yield from self.add(*piece)
        for room, window in self._rooms:
            yield room, self._pieces.pop(window)
        self._rooms = []


def _batches(windows: Iterable[tuple[int, list]], first_id: int) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    held = 0
    for number, (room, pieces) in enumerate(windows, first_id):
        offset = 0
        for key, start, ids, total in pieces:
            rows.append((key, start, len(ids) // 4, ids, total, number, offset, room == 0))
            offset += len(ids) // 4
        held += 4 * offset
        if held >= BATCH_BYTES:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    i8 = pa.int64()
    names = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (i8, i8, i8, pa.binary(), i8, i8, i8, pa.bool_()))], names)


def packed_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    size: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence: the document's id, ``start`` and ``length`` in
    its ids, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end
    marker), ``sequence_id`` and ``offset`` in the sequence."""
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = word_encoder(tokenizer_file), Windows(size, open_windows)

        def done() -> Iterator[tuple[int, list]]:
            for batch in batches:
                keys = batch.column(0).to_pylist()
                texts = (t.as_py() or "" for t in batch.column(1))
                for key, ids in zip(keys, encoder.encode(texts)):
                    yield from windows.add(key, 0, ids + end, len(ids) // 4 + 1)
            yield from windows.merge()

        yield from _batches(done(), TaskContext.get().partitionId() << 32)

    def repack(table: pa.Table) -> pa.Table:
        windows = Windows(size, open_windows)
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        first = (1 << 62) + (rows[0]["sequence_id"] >> 32) // GROUP_PARTITIONS * (1 << 32)

        def done() -> Iterator[tuple[int, list]]:
            for r in rows:
                yield from windows.add(r["key"], r["start"], r["ids"], r["doc_tokens"])
            yield from windows.merge()

        return pa.Table.from_batches(_batches(done(), first))

    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    pieces = staged(texts.mapInArrow(pack, SCHEMA), "packing")
    rests = pieces.where("not full").groupBy(F.shiftright("sequence_id", 32 + GROUP_PARTITIONS.bit_length() - 1)).applyInArrow(repack, SCHEMA)
    return pieces.where("full").unionByName(rests).drop("full").withColumnRenamed("key", id_col)
