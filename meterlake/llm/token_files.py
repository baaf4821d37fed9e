"""Token files for training: packed id matrices with segment lengths and position resets.

Documents are tokenised where they are read.  Texts longer than a sequence are cut without losing a token, and
the pieces of a block of documents are packed by best fit, decreasing.  A segment tree over the free room of all
open sequences finds the fullest one that still has room.
"""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import shared_store, slices
from meterlake.llm.word_tokens import word_tokens
from meterlake.session import materialize

#: Tokens that a task holds before it packs and writes them.
BLOCK_TOKENS = 4_000_000


class RoomTree:
    """Open sequences by free room; finds the smallest room of at least a given size in logarithmic time."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """(room, sequence) with the smallest room >= ``least``, removed from the tree; None if there is none."""
        node = least + self.width
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.width
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of every piece, and the number of sequences."""
    sequence, offset, used = [0] * len(lengths), [0] * len(lengths), 0
    tree = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[i])
        if found is None:
            found, used = (capacity, used), used + 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > lengths[i]:
            tree.add(room - lengths[i], sequence[i])
    return sequence, offset, used


def write_token_files(docs: DataFrame, model: str, folder: str, capacity: int = 2048, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write token files to ``folder`` (shared storage) and return one row per piece of a document.

    Each file is an ``.npz`` archive with ``ids`` (sequences x ``capacity``, 16-bit where ids allow it, filled up
    with ``end_id``), ``lengths`` (cumulative segment lengths over all rows) and ``resets`` (where positions start
    from 0 again: the first token of each segment, with a row's unused end as a last one).  Rows: ``key``,
    ``piece``, ``start``, ``length``, ``file``, ``sequence``, ``offset``.  A repeated task writes new files; those that
    count are listed last, in the Parquet folder ``manifest`` (``file``, ``pieces``, ``tokens``).  A null or empty text
    holds only the end.  Other columns are ignored.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file: a fixed size
    end = np.array([end_id], "<u4").tobytes()
    names = ["key", "piece", "start", "length", "file", "sequence", "offset"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held, size, kind = word_tokens(shared.value), [], 0, None
        for batch in slices(batches):
            kind = batch["key"].type
            for key_, value in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.frombuffer(tokens.ids(value or "") + end, "<u4")
                ids = ids.astype(np.uint16) if ids.max() < 1 << 16 else ids
                held += [(key_, piece, at, ids[at:at + capacity]) for piece, at in enumerate(range(0, len(ids), capacity))]
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield written(held, kind)
                    held, size = [], 0
        if held:
            yield written(held, kind)

    def written(held: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        lengths = [len(ids) for *_, ids in held]
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        matrix = np.full((used, capacity), end_id, np.result_type(*{ids.dtype for *_, ids in held}))
        for (*_, ids), row, at in zip(held, sequence, offset, strict=True):
            matrix[row, at:at + len(ids)] = ids
        starts = np.array(sequence) * capacity + offset
        ends = starts + lengths
        resets = np.union1d(starts, ends[ends < matrix.size])
        buffer, name = io.BytesIO(), f"{uuid.uuid4().hex}.npz"
        np.savez(buffer, ids=matrix, lengths=np.append(resets, matrix.size), resets=resets)
        store, path = shared_store(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(posixpath.join(path, name)) as out:
            out.write(buffer.getbuffer())
        keys, pieces, begins, _ = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, kind), pa.array(pieces, pa.int32()), pa.array(begins, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array([name] * len(held)), pa.array(sequence, pa.int64()),
             pa.array(offset, pa.int64())], names)

    schema = (f"key {source.schema['key'].dataType.simpleString()}, piece int, start long, length long, file string, "
              "sequence long, offset long")
    written_pieces = materialize(source.mapInArrow(write, schema))
    (written_pieces.groupBy("file").agg(F.count("*").alias("pieces"), F.sum("length").alias("tokens"))
     .coalesce(1).write.parquet(posixpath.join(folder, "manifest")))
    return written_pieces.withColumnRenamed("key", key)
