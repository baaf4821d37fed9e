"""Packing token sequences of a fixed capacity: exact complements first, best fit for what is left.

How pieces fit together depends on their lengths alone, so the plan is made on the counts per length (at most
``capacity`` numbers, however many pieces there are).  Longest first, a length's gap is looked up among the
available single lengths, sums of two and sums of three; a combination that fills it exactly is used as often as
its lengths are available.  Lengths without such a combination are placed by best fit, decreasing.  Every piece
then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.common import slices
from meterlake.llm.word_tokens import word_tokens
from meterlake.session import materialize

#: A plan: lengths that lie side by side in one sequence, and in how many sequences they do.
Plan = list[tuple[tuple[int, ...], int]]


def cut_tokens(docs: DataFrame, model: str, capacity: int, key: str = "doc_id", text: str = "text",
               end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` and, on
    request, ``ids`` (both over little-endian unsigned 32-bit ids).  A null or empty text is one piece that holds
    only the end.  Keys may be null or repeat; other columns are ignored.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file: a fixed size
    end = np.array([end_id], "<u4").tobytes()
    names = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(shared.value)
        for batch in slices(batches):
            rows, kinds = [], [batch["key"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            for key_, value in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = tokens.ids(value or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key_, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=False)], names)

    schema = f"key {source.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return source.mapInArrow(cut, schema + ", ids binary" * keep_ids).withColumnRenamed("key", key)


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Combine ``counts`` pieces per length into as few sequences of ``capacity`` as the method finds."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: Plan = []
    residual: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1  # this one is placed; its partners come from the rest
            partners = _exact_partners(left, capacity - length)
            left[length] += 1
            if partners is None:
                residual[length] = int(left[length])
                left[length] = 0
                break
            lengths = (length, *partners)
            times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
            for n in lengths:
                left[n] -= times
            plan.append((lengths, times))
    return plan + _best_fit(residual, capacity)


def _exact_partners(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Up to three available lengths whose sum is ``gap``, the largest first; None if there are none."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    if pair := _exact_pair(left, gap):
        return pair
    for first in np.flatnonzero(left[:gap - 1])[::-1]:
        left[first] -= 1
        pair = _exact_pair(left, gap - int(first))
        left[first] += 1
        if pair:
            return (int(first), *pair)
    return None


def _exact_pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two available lengths with the sum ``gap``: each length looks its complement up by address."""
    lengths = np.arange(gap // 2 + gap % 2, gap)
    found = lengths[(left[lengths] > 0) & (left[gap - lengths] > (2 * lengths == gap))]
    return (int(found[-1]), int(gap - found[-1])) if len(found) else None


def _best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Longest first, each into the fullest sequence that has room; equal sequences are filled together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free room
    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            room = next((r for r in range(length, capacity) if open_[r]), None)
            if room is None:
                each = min(capacity // length, count)
                lengths, times = (length,) * each, count // each
                open_[capacity - length * each].append((lengths, times))
                count -= each * times
                continue
            lengths, times = open_[room].pop()
            each = min(room // length, count)
            used = min(times, count // each)
            if times > used:
                open_[room].append((lengths, times - used))
            open_[room - length * each].append((lengths + (length,) * each, used))
            count -= each * used
    return [same for groups in open_.values() for same in groups]


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` from 1 to ``capacity``) a ``sequence_id`` and an ``offset``.

    Sequences are filled without gaps from offset 0.  ``order`` names columns that tell pieces apart (rows equal in
    them get places in any order).  ``pieces`` is read twice, so pass a stored table.  An empty table stays empty.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Pieces are numbered within (length, part), so that a common length is spread over many tasks.
    numbered = pieces.withColumn("part_", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = materialize(numbered.groupBy("length", "part_").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.select("length", "part_", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part_")) - F.col("n")).alias("before_"))
    rank = F.row_number().over(Window.partitionBy("length", "part_").orderBy(*order)) - 1
    place = place_of(plan_sequences(counts, capacity))
    return (numbered.withColumn("rank_", rank).join(before, ["length", "part_"])
            .withColumn("place_", place("length", F.col("rank_") + F.col("before_")))
            .select(*pieces.columns, "place_.sequence_id", "place_.offset"))


def place_of(plan: Plan):
    """Column function (length, number among the pieces of that length) -> sequence and offset."""
    slots, taken, sequence = [], defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    lengths, firsts, sequences, offsets = np.array(sorted(slots) or [(0, 0, 0, 0)], np.int64).T
    keys = lengths << 45 | firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy(np.int64) << 45 | number.to_numpy(np.int64)
        slot = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + (wanted - keys[slot]), "offset": offsets[slot]})

    return place
