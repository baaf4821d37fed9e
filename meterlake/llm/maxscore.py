"""Exact top-k search by inner product, pruned by score bounds as in MaxScore.

A vector's dimensions are its terms.  In a block of candidates every term of a query has score bounds: the least and
the most it adds for any of them.  Given the k-th best score so far, the terms split in two.  The essential ones, those
with the widest bounds, are added up for all candidates; without a gain on one of them no candidate gets into the
result.  The others are probed a few at a time, only for candidates whose sum and remaining bounds can still compete.
The k-th best score carries over to the next block, and the blocks' best candidates are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import materialize

CANDIDATES, QUERIES, STEP = 8192, 256, 8
LOWEST = np.iinfo(np.int64).min


def scaled_vectors(vectors: DataFrame, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``id`` and ``terms``: every component x as floor(scale * x), and the columns named in ``carry``.

    Left out are rows with a null key and vectors that are null or hold a null or non-finite component.
    """
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale).cast("long"))
    bad = F.exists(F.col(vector), lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("id"), x.alias("terms"), *carry)


def blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Pack up to ``rows`` vectors into one row, (``name``_ids, ``name``_terms); shorter vectors end in zeros."""

    def packed(ids: np.ndarray, terms: list[np.ndarray]) -> pd.DataFrame:
        matrix = np.zeros((len(terms), max(1, *map(len, terms)) if terms else 1), np.int64)
        for row, values in zip(matrix, terms, strict=True):
            row[:len(values)] = values
        return pd.DataFrame({f"{name}_ids": [ids.astype(np.int64).tobytes()], f"{name}_terms": [matrix.tobytes()]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"id": [], "terms": []})
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            while len(held) >= rows:
                yield packed(held["id"].to_numpy()[:rows], [*held["terms"][:rows]])
                held = held[rows:]
        if len(held):
            yield packed(held["id"].to_numpy(), [*held["terms"]])

    return vectors.select("id", "terms").mapInPandas(pack, f"{name}_ids binary, {name}_terms binary")


def top_of_block(query: np.ndarray, own_id: int, ids: np.ndarray, terms: np.ndarray, k: int,
                 bounds: tuple[np.ndarray, np.ndarray], reached: int = LOWEST) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the query's best candidates in a block, up to k, and its k-th best score so far.

    ``terms`` has a row per dimension.  Candidates that score below ``reached`` are left out.
    """
    ends = query * bounds[0], query * bounds[1]
    low, high = np.minimum(*ends), np.maximum(*ends)  # per term, over the block
    order = np.argsort(low - high, kind="stable")
    rest = np.append(np.cumsum(high[order][::-1])[::-1], 0)  # the most that the terms from here on can add
    alive = np.flatnonzero(ids != own_id)
    sums = query[order[:STEP]] @ terms[order[:STEP]]
    if len(alive) > k:  # score the leaders fully: the k-th of them bounds the result from below
        lead = alive[np.argpartition(-sums[alive], k - 1)[:4 * k]]
        reached = max(reached, int(np.partition(query @ terms[:, lead], -k)[-k]))
    # Essential are the first terms after which a candidate with the least on all of them is out of the running.
    hopeless = np.flatnonzero(np.append(0, np.cumsum(low[order])) + rest < reached)
    essential = max(STEP, hopeless[0] if len(hopeless) else len(order))
    sums = (sums + query[order[STEP:essential]] @ terms[order[STEP:essential]])[alive]
    for at in range(essential, len(order), STEP):
        competes = sums + rest[at] >= reached
        alive, sums = alive[competes], sums[competes]
        probed = order[at:at + STEP]
        sums = sums + query[probed] @ terms[probed][:, alive]
    best = np.lexsort((ids[alive], -sums))[:k]
    if len(best) == k:
        reached = max(reached, int(sums[best[-1]]))
    return ids[alive[best]], sums[best], reached


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries`` (both as ``scaled_vectors`` gives them).

    Rows: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores rank by smaller id.  A query never
    finds the row with its own id.  Each block of queries meets each block of candidates once.
    """

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = {}  # k-th best score per query over the blocks that this task has seen
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.vector_ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                terms = np.frombuffer(row.vector_terms, np.int64).reshape(len(ids), -1)
                wanted = np.frombuffer(row.query_terms, np.int64).reshape(len(query_ids), -1)
                width = min(terms.shape[1], wanted.shape[1])  # further components meet zeros
                terms = np.ascontiguousarray(terms[:, :width].T)
                bounds = terms.max(1), terms.min(1)
                found = []
                for query, own_id in zip(wanted[:, :width], query_ids, strict=True):
                    found.append(top_of_block(query, own_id, ids, terms, k, bounds, reached.get((own_id, query.tobytes()), LOWEST)))
                    reached[own_id, query.tobytes()] = found[-1][2]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(f[0]) for f in found]),
                                    "vec_id": np.concatenate([f[0] for f in found]),
                                    "score": np.concatenate([f[1] for f in found])})

    # Packed rows: a pair is a whole block of queries against a whole block of candidates.
    pairs = materialize(blocks(vectors, CANDIDATES, "vector")).crossJoin(materialize(blocks(queries, QUERIES, "query")))
    merged = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
