"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Both searches, for an anchor's positives and for the negatives just below each of them, ask for the best rows
within a range of scores.  Candidates lie in buckets of similar length, each with its rows in order along every
coordinate.  The least score that still counts and the bucket's length give the least cosine, and with it the range
of values that a candidate can have in the coordinates where the anchor is largest.  Only rows inside all these
ranges are scored exactly.  Every result raises the least score for the buckets that follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import materialize

#: Rows of a bucket, anchors that meet it together, and coordinates whose lists are intersected.
BUCKET_ROWS, ANCHORS, FOCUS = 4096, 256, 4
#: Allowance for rounding in cosines; exact scores decide.
SLACK = 1e-9
LOWEST, HIGHEST = -2 ** 62, 2 ** 62


class Bucket(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    terms: np.ndarray  # a row per vector
    lengths: np.ndarray
    order: np.ndarray  # per coordinate, the rows by rising value in the vectors scaled to length 1


def _unit(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return terms / np.maximum(lengths, 1e-300)[..., None]


def make_bucket(ids: np.ndarray, labels: np.ndarray, vectors: list[np.ndarray]) -> Bucket:
    """Vectors of different widths end in zeros."""
    terms = np.zeros((len(vectors), max(1, *map(len, vectors))), np.int64)
    for row, values in zip(terms, vectors, strict=True):
        row[:len(values)] = values
    lengths = np.sqrt((terms.astype(float) ** 2).sum(1))
    return Bucket(ids.astype(np.int64), labels.astype(np.int64), terms, lengths,
                  np.argsort(_unit(terms, lengths), axis=0, kind="stable").T.astype(np.int32))


def feasible(bucket: Bucket, anchor: np.ndarray, least: int) -> np.ndarray:
    """Rows of the bucket whose inner product with ``anchor`` can reach ``least``; few others come along."""
    rows = len(bucket.ids)
    if least <= 0:
        return np.arange(rows)
    length = math.sqrt((anchor.astype(float) ** 2).sum())
    cosine = least / max(length * bucket.lengths.max(), 1e-300) - SLACK
    if cosine > 1:
        return np.arange(0)
    unit, reach, hits, lists = anchor / length, math.acos(cosine), np.zeros(rows, np.int8), 0
    width = min(len(unit), len(bucket.order))
    for at in np.argsort(-np.abs(unit[:width]), kind="stable")[:FOCUS]:
        angle = math.acos(min(1.0, max(-1.0, unit[at])))
        ends = math.cos(min(math.pi, angle + reach)) - SLACK, math.cos(max(0.0, angle - reach)) + SLACK
        order = bucket.order[at]
        values = bucket.terms[order, at] / np.maximum(bucket.lengths[order], 1e-300)
        low, high = np.searchsorted(values, ends[0], "left"), np.searchsorted(values, ends[1], "right")
        if high - low < rows:  # otherwise the list excludes nothing
            hits[order[low:high]] += 1
            lists += 1
    return np.flatnonzero(hits == lists)


class Wanted:
    """An anchor with the ranges of scores it asks for, and the best ``k`` rows found in each so far."""

    def __init__(self, anchor: int, label: int, terms: np.ndarray, ranges: list[tuple[int, int, int]], k: int):
        self.anchor, self.label, self.terms, self.k = anchor, label, terms, k
        self.ranges = [r for r in ranges if r[1] <= r[2]]  # (name, lowest, highest score)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in self.ranges]

    def least(self, at: int) -> int:
        scores = self.best[at][1]
        return max(self.ranges[at][1], int(scores[-1])) if len(scores) == self.k else self.ranges[at][1]

    def look_into(self, bucket: Bucket, same_label: bool) -> None:
        if not self.ranges:
            return
        rows = feasible(bucket, self.terms, min(map(self.least, range(len(self.ranges)))))
        rows = rows[((bucket.labels[rows] == self.label) == same_label) & (bucket.ids[rows] != self.anchor)]
        width = min(len(self.terms), bucket.terms.shape[1])  # further components meet zeros
        ids, scores = bucket.ids[rows], bucket.terms[rows, :width] @ self.terms[:width]
        for at, (_, _, highest) in enumerate(self.ranges):
            fits = (scores >= self.least(at)) & (scores <= highest)
            if fits.any():
                both = [np.concatenate(pair) for pair in zip(self.best[at], (ids[fits], scores[fits]), strict=True)]
                top = np.lexsort((both[0], -both[1]))[:self.k]
                self.best[at] = both[0][top], both[1][top]


def length_buckets(vectors: DataFrame, rows: int) -> DataFrame:
    """One packed row per bucket of about ``rows`` vectors (``id``, ``label``, ``terms``), the longest first."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        held = pd.concat(held) if held else []
        for start in range(0, len(held), rows):
            part = held[start:start + rows]
            bucket = make_bucket(part["id"].to_numpy(), part["label"].to_numpy(), [*part["terms"]])
            yield pd.DataFrame({name: [array.tobytes()] for name, array in bucket._asdict().items()})

    parts = max(1, -(-vectors.count() // rows))
    length = F.aggregate("terms", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.select("id", "label", "terms", length.alias("length"))
            .repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
            .drop("length").mapInPandas(pack, ", ".join(f"{name} binary" for name in Bucket._fields)))


def unpack(row) -> Bucket:
    ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
    return Bucket(ids, labels, np.frombuffer(row.terms, np.int64).reshape(len(ids), -1),
                  np.frombuffer(row.lengths, float), np.frombuffer(row.order, np.int32).reshape(-1, len(ids)))


def best_in_ranges(buckets: DataFrame, wanted: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each range of scores that an anchor asks for.

    ``wanted`` has ``id``, ``label``, ``terms`` and ``ranges``, an array of (name, lowest, highest).  Rows:
    ``anchor_id``, ``range`` (its name), ``rank`` (from 1), ``id``, ``score``; equal scores rank by smaller id.
    """
    blocks = max(1, -(-wanted.count() // ANCHORS))
    anchors = (wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
               .groupBy("block").agg(F.collect_list(F.struct("id", "label", "terms", "ranges")).alias("anchors")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = {}
        for batch in batches:
            for row in batch.itertuples():
                if row.block not in blocks:
                    blocks[row.block] = [Wanted(a["id"], a["label"], np.asarray(a["terms"], np.int64),
                                                [(r["name"], r["lowest"], r["highest"]) for r in a["ranges"]], k)
                                         for a in row.anchors]
                bucket = unpack(row)
                for anchor in blocks[row.block]:
                    anchor.look_into(bucket, same_label)
        for found in blocks.values():
            parts = [(a.anchor, r[0], *best) for a in found for r, best in zip(a.ranges, a.best, strict=True) if len(best[0])]
            if parts:
                counts = [len(p[2]) for p in parts]
                yield pd.DataFrame({"anchor_id": np.repeat([p[0] for p in parts], counts),
                                    "range": np.repeat([p[1] for p in parts], counts),
                                    "id": np.concatenate([p[2] for p in parts]),
                                    "score": np.concatenate([p[3] for p in parts])})

    merged = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    # Packed rows: a pair is a whole block of anchors against a whole bucket.
    return (buckets.crossJoin(anchors).mapInPandas(search, "anchor_id long, range long, id long, score long")
            .withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k)
            .select("anchor_id", "range", "rank", "id", "score"))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, up to ``negatives`` rows of other labels.

    A negative scores at most as high as the positive and at least ``least_percent`` percent of that.  Both tables
    have whole numbers ``id``, ``label`` and ``terms`` (an array); rows with a null in one of them take no part, and
    of rows that share an id only the smallest counts.  Rows: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``; higher scores rank first, then smaller ids.  An anchor
    without positives, or a positive with a score below 0, has no negatives.
    """

    def distinct(table: DataFrame) -> DataFrame:
        return (table.where("id is not null and label is not null and terms is not null")
                .groupBy("id").agg(F.min(F.struct("label", "terms")).alias("row")).select("id", "row.*"))

    vectors, anchors = materialize(distinct(vectors)), materialize(distinct(anchors))
    buckets = materialize(length_buckets(vectors, BUCKET_ROWS))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(LOWEST).alias("lowest"), F.lit(HIGHEST).alias("highest")))
    matches = materialize(best_in_ranges(buckets, anchors.withColumn("ranges", whole), positives, True)
                          .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    below = F.struct(F.col("positive_id").alias("name"), F.expr(f"({least_percent} * positive_score + 99) div 100").alias("lowest"),
                     F.col("positive_score").alias("highest"))
    ranges = (matches.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(below).alias("ranges")))
    found = best_in_ranges(buckets, anchors.join(ranges, "id"), negatives, False)
    return (found.withColumnRenamed("range", "positive_id").join(matches, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
