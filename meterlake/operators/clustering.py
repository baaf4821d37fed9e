"""Fleet k-means: one small k-means problem per key, all keys iterated together.

Points are partitioned by key and kept in memory; every Lloyd iteration
builds each key's k centres (a grouped mean with map-side partial
aggregation), gathers them into one short array per key, and joins that array
to the points by key, so the points never move between iterations and no pair
of points is ever formed.  Each point takes the nearest centre (ties to the
lower cluster id) and iterations stop when no point changes cluster.  A
cluster that loses all its points keeps its previous centre.  Initial centres
are the points at the lowest, middle and highest position of a per-point
ordering value (deterministic, spread over the range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import checkpoint_dir


def _dist2(a, b, dims: int):
    return F.aggregate(F.sequence(F.lit(1), F.lit(dims)), F.lit(0.0),
                       lambda acc, i: acc + (F.element_at(a, i) - F.element_at(b, i)) ** 2)


def _nearest(vec, centres, dims: int):
    """Cluster id of the nearest centre in an array of (cluster, center) structs."""
    scored = F.transform(centres, lambda c: F.struct(_dist2(vec, c["center"], dims).alias("d"), c["cluster"].alias("c")))
    return F.array_min(scored)["c"]


def fleet_kmeans(points: DataFrame, key: str, pid: str, vec: str, dims: int, k: int = 3, init_by: str | None = None,
                 max_iter: int = 300) -> tuple[DataFrame, DataFrame]:
    """Returns (assignments: key, pid, cluster; centres: key, cluster, center, size).

    Keys with fewer than k points are left out.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    cnt = points.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    order = init_by or pid
    w = Window.partitionBy(key).orderBy(F.col(order), F.col(pid))
    pts = (points.join(cnt.where(F.col("_n") >= k), key)
           .withColumn("_r", F.row_number().over(w) - 1)
           .select(key, pid, vec, "_r", "_n"))
    picks = [F.lit(0)] + [F.floor((F.col("_n") - 1) * j / (k - 1)) for j in range(1, k)]
    seeds = F.filter(F.array(*[F.when(F.col("_r") == p, F.struct(F.lit(c).alias("cluster"), F.col(vec).alias("center")))
                               for c, p in enumerate(picks)]), lambda x: x.isNotNull())
    init = (pts.select(key, F.explode(seeds).alias("s")).select(key, "s.cluster", "s.center")
            .withColumn("size", F.lit(0).cast("long")))
    pts = pts.select(key, pid, vec).repartition(key).withColumn("cluster", F.lit(-1)).cache()
    centres = init.checkpoint(eager=True)
    assign = pts
    for _ in range(max_iter):
        arr = centres.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("_cs"))
        nxt = (assign.join(arr, key).withColumn("_new", _nearest(F.col(vec), F.col("_cs"), dims))
               .select(key, pid, vec, F.col("_new").alias("cluster"), (F.col("_new") != F.col("cluster")).alias("_chg")))
        nxt = nxt.checkpoint(eager=True)
        changed = nxt.where("_chg").limit(1).count()
        assign = nxt.drop("_chg")
        new_c = assign.groupBy(key, "cluster").agg(
            F.array(*[F.avg(F.element_at(vec, i + 1)) for i in range(dims)]).alias("center"),
            F.count(F.lit(1)).alias("size"))
        kept = centres.join(new_c.select(key, "cluster"), [key, "cluster"], "left_anti").withColumn("size", F.lit(0).cast("long"))
        centres = new_c.unionByName(kept.select(key, "cluster", "center", "size")).checkpoint(eager=True)
        if changed == 0:
            break
    pts.unpersist()
    return assign.select(key, pid, "cluster"), centres


def kmeans_per_key(points: DataFrame, key: str, pid: str, vec: str, k: int = 3, n_init: int = 10, seed: int = 42,
                   max_iter: int = 300, init_by: str | None = None) -> DataFrame:
    """k-means solved inside one task per key (``groupBy(key).applyInPandas``): key, pid, cluster, inertia.

    For keys whose point count is bounded (days of one meter), a task holds at
    most a few hundred short vectors, so the whole fleet is one Spark stage.
    Starts: the points at the lowest, middle and highest ``init_by`` value, and
    ``n_init - 1`` k-means++ starts seeded by (seed, key); the lowest inertia
    wins.  Keys with fewer than k points are left out.
    """
    import zlib

    import numpy as np
    import pandas as pd

    out_schema = f"{key} long, {pid} date, cluster int, inertia double" if dict(points.dtypes)[pid] == "date" \
        else f"{key} long, {pid} long, cluster int, inertia double"

    def lloyd(X: np.ndarray, C: np.ndarray):
        lab = None
        for _ in range(max_iter):
            d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
            new = d.argmin(1)
            if lab is not None and np.array_equal(new, lab):
                break
            lab = new
            for c in range(len(C)):
                m = lab == c
                if m.any():
                    C[c] = X[m].mean(0)
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        return lab, float(d[np.arange(len(X)), lab].sum())

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        kv = pdf[key].iloc[0]
        if len(pdf) < k:
            return pd.DataFrame(columns=[key, pid, "cluster", "inertia"])
        order = pdf[init_by].to_numpy() if init_by else np.arange(len(pdf))
        pdf = pdf.iloc[np.lexsort((pdf[pid].to_numpy(), order))]
        X = np.vstack(pdf[vec].to_numpy()).astype(float)
        n = len(X)
        starts = [X[[0] + [int((n - 1) * j // (k - 1)) for j in range(1, k)]].copy()]
        rng = np.random.default_rng([seed, zlib.crc32(str(kv).encode())])
        for _ in range(n_init - 1):
            C = [X[rng.integers(n)]]
            for _ in range(1, k):
                d = np.min(((X[:, None, :] - np.asarray(C)[None]) ** 2).sum(-1), axis=1)
                p = d / d.sum() if d.sum() > 0 else np.full(n, 1.0 / n)
                C.append(X[rng.choice(n, p=p)])
            starts.append(np.asarray(C, dtype=float))
        best = None
        for C in starts:
            lab, inertia = lloyd(X, C)
            if best is None or inertia < best[1] - 1e-12:
                best = (lab, inertia)
        return pd.DataFrame({key: kv, pid: pdf[pid].to_numpy(), "cluster": best[0].astype("int32"),
                             "inertia": best[1]})

    cols = [key, pid, vec] + ([init_by] if init_by else [])
    return points.select(*cols).groupBy(key).applyInPandas(solve, out_schema)
