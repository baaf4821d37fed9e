"""Order MinHash fingerprints: likeness that follows edit distance, because word order counts.

A text's k-mers are numbered by occurrence, so that repeats count, and hashed.  For each of ``SIGNATURES`` hash
orders the two smallest k-mers are taken, put back into text order and hashed together.  Two texts share such a
value only where both hold the same k-mers in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import range_bounds, range_number, slices

SIGNATURES, KMER, BLOCK = 64, 8, 8192
_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 1 << 32, (SIGNATURES, 1), np.uint32)
_FACTORS = _random.integers(0, 1 << 32, (SIGNATURES, 1), np.uint32) | np.uint32(1)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # odd numbers with well-spread bits


def signature(text: str) -> np.ndarray:
    """``SIGNATURES`` 16-bit values; a text shorter than a k-mer counts as one padded k-mer."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(points) < KMER:
        points = np.pad(points, (0, KMER - len(points)))
    hashes, width, factor = points + np.uint64(1), 1, _MIX
    while width < KMER:  # each step joins neighbours, so k-mers of length 2, 4, 8 follow
        hashes = (hashes[:-width] * factor) ^ (hashes[width:] + (hashes[width:] >> np.uint64(29)))
        width, factor = 2 * width, (factor ^ _STEP << np.uint64(width)) | np.uint64(1)
    hashes *= _STEP
    hashes += _number_repeats(hashes) * _MIX
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    at = np.arange(len(keys))
    while len(at) > BLOCK:  # a long text: first the smallest two of every block
        at = np.unique(np.concatenate([at[i + _smallest(keys[at[i:i + BLOCK]]).ravel()]
                                       for i in range(0, len(at), BLOCK)]))
    first, second = at[np.sort(_smallest(keys[at]), axis=1)].T
    pairs = (hashes[first] * _STEP + hashes[second]) * _MIX
    return (pairs >> np.uint64(48)).astype(np.uint16)


def _number_repeats(hashes: np.ndarray) -> np.ndarray:
    """0 for the first occurrence of a value, 1 for the second, and so on."""
    number = np.zeros(len(hashes), np.uint64)
    slots = (hashes >> np.uint64(40)).astype(np.int64) & ((1 << max(10, len(hashes).bit_length() + 2)) - 1)
    some = np.flatnonzero(np.bincount(slots)[slots] > 1)  # only these can be repeats
    order = some[np.argsort(hashes[some], kind="stable")]
    values = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    number[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return number


def _smallest(keys: np.ndarray) -> np.ndarray:
    """Places of the two smallest keys in each hash order, (SIGNATURES, 2)."""
    ranks = (keys[None, :] ^ _FLIPS) * _FACTORS
    first = ranks.argmin(1)
    ranks[np.arange(SIGNATURES), first] = np.iinfo(np.uint32).max
    return np.stack([first, ranks.argmin(1)], 1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, the text with its second half replaced by the start of the next text, and compare.

    The next text is that of the next smaller ``key``; after the smallest comes the largest.  Rows: ``key``,
    ``n_chars``, ``edited`` (the changed text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the changed and to the next text).  A null text counts as empty.  Rows with equal
    keys follow each other by their text's hash; those with a null key are ignored, as are other columns.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    source = source.where("key is not null")
    # Several small ranges for each task even out how long tasks run.
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(source, "key", parts, 20)
    number = range_number(bounds)
    ends = F.array(*map(F.lit, bounds)) if bounds else F.array(F.lit(0))
    # The largest text of a range also follows the smallest of the range above it, so it goes there as well.
    is_end = F.element_at(ends, F.col("part") + 1) == F.col("key")
    above = (F.col("part") + 1) % F.lit(max(1, len(bounds)))
    place = lambda part, edge: F.struct(part.cast("int").alias("part"), F.lit(edge).alias("edge"))
    places = F.when(is_end, F.array(place(F.col("part"), False), place(above, True))).otherwise(
        F.array(place(F.col("part"), False)))
    ranged = (source.withColumn("part", number("key")).select("key", "text", F.explode(places).alias("at"))
              .select("at.part", "at.edge", "key", "text").repartition("part")
              .sortWithinPartitions("part", "edge", F.desc("key"), F.xxhash64("text")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in slices(batches):
            rows = []
            for part, edge, key_, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                now = (part, edge, key_, value, signature(value))
                if before and before[0] == part and not before[1]:
                    rows.append(_compared(before, now))
                before = now
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names)

    names = ["key", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return ranged.select("part", "edge", F.col("key").cast("long"), "text").mapInArrow(
        compare, "key long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").withColumnRenamed("key", key)


def _compared(this: tuple, following: tuple) -> tuple:
    *_, key, text, own = this
    half = len(text) // 2
    edited = text[:len(text) - half] + following[3][:half]
    changed = signature(edited)
    return (key, len(text), edited, own.tobytes().hex(), changed.tobytes().hex(),
            likeness(own, changed), likeness(own, following[4]))
