"""Isolation forest (Liu, Ting and Zhou, 2008) trained and applied with Spark.

Training: each tree draws ``max_samples`` rows by the smallest hash of
(row id, tree, seed), so the draw is reproducible and independent of
partitioning.  Only rows whose hash falls under a small threshold are expanded
into (tree, row) candidates, so the expansion is about trees x samples rows,
not trees x table rows.  Trees are grown by ``groupBy(tree).applyInPandas``.
The forest is bounded by its parameters (trees x 2 x samples nodes), so it is
collected once and broadcast to a vectorised ``mapInPandas`` scorer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int, depth int"
EULER_GAMMA = 0.5772156649015329


def avg_path_length(n) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def sample_per_tree(df: DataFrame, id_col: str, trees: int, max_samples: int, seed: int) -> DataFrame:
    n = df.count()
    m = min(max_samples, n)
    frac = 1.0 if n <= 4 * max_samples else min(1.0, 4.0 * max_samples / n)
    u = lambda t: (F.abs(F.xxhash64(F.col(id_col), t, F.lit(seed))) % 1_000_000_007) / 1_000_000_007.0
    cand = df.select("*", F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: u(t) < frac))
                     .alias("tree"))
    cand = cand.withColumn("_u", u(F.col("tree")))
    from meterlake.operators.ranking import top_n_per_key
    picked = top_n_per_key(cand.withColumn("_neg", -F.col("_u")), ["tree"], ["_neg"], m, "_r").drop("_r", "_neg", "_u")
    short = picked.groupBy("tree").count().where(F.col("count") < m).limit(1).count()
    if short or picked.select("tree").distinct().count() < trees:
        if frac >= 1.0:
            raise RuntimeError("sampling failed")
        cand = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
        cand = cand.withColumn("_neg", -u(F.col("tree")))
        picked = top_n_per_key(cand, ["tree"], ["_neg"], m, "_r").drop("_r", "_neg")
    return picked


def grow_forest(samples: DataFrame, features: list[str], max_samples: int, seed: int) -> DataFrame:
    limit = int(math.ceil(math.log2(max(max_samples, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        X = pdf[features].to_numpy(dtype=float)
        nodes = []

        def build(idx: np.ndarray, depth: int) -> int:
            nid = len(nodes)
            nodes.append(None)
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if depth >= limit or len(idx) <= 1 or len(usable) == 0:
                nodes[nid] = (tree, nid, -1, 0.0, -1, -1, len(idx), depth)
                return nid
            f = int(rng.choice(usable))
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < thr
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            nodes[nid] = (tree, nid, f, thr, left, right, len(idx), depth)
            return nid

        build(np.arange(len(X)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    return samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


class Forest:
    """Flat node arrays of a trained forest, small enough to broadcast."""

    def __init__(self, nodes: pd.DataFrame, max_samples: int):
        nodes = nodes.sort_values(["tree", "node"])
        self.trees = int(nodes["tree"].nunique())
        offsets = nodes.groupby("tree")["node"].transform("size").groupby(nodes["tree"]).first().cumsum().shift(
            fill_value=0)
        base = nodes["tree"].map(offsets).to_numpy()
        self.roots = offsets.to_numpy()
        self.feature = nodes["feature"].to_numpy()
        self.threshold = nodes["threshold"].to_numpy()
        self.left = np.where(nodes["left"].to_numpy() >= 0, nodes["left"].to_numpy() + base, -1)
        self.right = np.where(nodes["right"].to_numpy() >= 0, nodes["right"].to_numpy() + base, -1)
        self.leaf_len = nodes["depth"].to_numpy() + avg_path_length(nodes["size"].to_numpy())
        self.norm = float(avg_path_length(np.array([max_samples]))[0])

    def score(self, X: np.ndarray) -> np.ndarray:
        """-2^(-mean path length / c(max_samples)), as in scikit-learn's score_samples."""
        total = np.zeros(len(X))
        rows = np.arange(len(X))
        for root in self.roots:
            node = np.full(len(X), root)
            while True:
                f = self.feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                fi = np.where(inner, f, 0)
                go_left = X[rows, fi] < self.threshold[node]
                nxt = np.where(go_left, self.left[node], self.right[node])
                node = np.where(inner, nxt, node)
            total += self.leaf_len[node]
        return -np.power(2.0, -(total / self.trees) / self.norm)


def fit_forest(df: DataFrame, id_col: str, features: list[str], trees: int = 100, max_samples: int = 256,
               seed: int = 42) -> pd.DataFrame:
    samples = sample_per_tree(df.select(id_col, *features), id_col, trees, max_samples, seed)
    return grow_forest(samples, features, max_samples, seed).toPandas()


def score_rows(spark: SparkSession, df: DataFrame, nodes: pd.DataFrame, features: list[str], max_samples: int,
               name: str = "raw_score") -> DataFrame:
    forest = spark.sparkContext.broadcast(Forest(nodes, max_samples))
    schema = StructType(list(df.schema.fields) + [StructField(name, DoubleType())])

    def scorer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = forest.value
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            yield pdf.assign(**{name: f.score(X) if len(X) else np.zeros(0)})

    return df.mapInPandas(scorer, schema)
