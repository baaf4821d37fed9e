"""Exact quantiles per group without holding a group's values in one task.

An order statistic of a group is found by narrowing a value range: a grouped
histogram (counts, min and max per bin, with map-side partial aggregation)
locates the bin holding the wanted rank, the bin's own min and max become the
next range, and the rank is shifted by the rows below it.  Equal values always
share a bin, so a bin's values are exactly those inside its [min, max].  Once
a range holds at most ``gather_limit`` rows they are ranked directly.  The
first level is shared by all wanted ranks of a group; later levels only touch
rows inside the chosen ranges.  Groups above ``gather_limit`` are few for their
size, so their ranges are broadcast and their rows stay where they are; all
other groups are ranked directly, each row shuffled once.

Quantiles interpolate linearly between the order statistics at floor and ceil
of p * (n - 1), as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import checkpoint_dir, spread

BINS = 4096
GATHER_LIMIT = 50_000


def _bin(v, lo, hi, bins: int):
    width = (hi - lo) / F.lit(float(bins))
    return F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((v - lo) / width).cast("int"), F.lit(bins - 1)))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str],
                    bins: int = BINS, gather_limit: int = GATHER_LIMIT, max_levels: int = 64,
                    materialize: bool = True, each: str | None = None, reach: float | None = None) -> DataFrame:
    """keys..., n, and one column per name: the exact interpolated quantile of ``value`` (nulls ignored).

    The search reads the values several times; with ``materialize`` they are
    checkpointed once first so the input's own shuffles run only once.

    ``each`` names a key whose column is an array: a row belongs to the group of every element.  It is shuffled by the
    other keys, once for all its groups.
    With ``reach``, ``low`` and ``high`` are the least and the greatest value that lie no further outside the first and
    the last quantile than ``reach`` times the distance between these two.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    if materialize:
        v = v.checkpoint(eager=True)
    shared = [k for k in keys if k != each]

    def by_group(rows: DataFrame) -> DataFrame:
        return rows.withColumn(each, F.explode(each)) if each else rows

    stats = by_group(v).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"),
                                           F.max("_v").alias("_hi")).checkpoint(eager=True)
    # Wanted 0-based ranks: floor and ceil of p * (n - 1) for every p.
    wanted = F.array_distinct(F.flatten(F.array(*[
        F.array(F.floor(F.lit(p) * (F.col("n") - 1)), F.ceil(F.lit(p) * (F.col("n") - 1))) for p in probs])))
    large = stats.where(F.col("n") > gather_limit)
    busy = large.select(*shared)
    if each:
        # Groups that share their rows with a large one are searched like it.
        busy = busy.distinct()
        large = stats.join(F.broadcast(busy), shared, "left_semi")
    # Groups small enough to rank directly skip the histogram.
    small = by_group(spread(v.join(F.broadcast(busy), shared, "left_anti"), *shared))
    wg = Window.partitionBy(*keys).orderBy("_v")
    whole = wg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = small.select(*keys, "_v", (F.row_number().over(wg) - 1).cast("long").alias("_k"),
                          F.count(F.lit(1)).over(whole).alias("n"))
    ends = {}
    if reach is not None:
        first, last = (_interpolated(p, lambda k: F.max(F.when(F.col("_k") == k, F.col("_v"))).over(whole))
                       for p in (probs[0], probs[-1]))
        ranked = ranked.withColumns({"_first": first, "_last": last})
        ends = _ends("_first", "_last", reach)
        ranked = ranked.withColumns({name: e.over(whole) for name, e in ends.items()})
    direct = ranked.where(F.array_contains(wanted, F.col("_k"))).select(*keys, "_k", F.col("_v").alias("_val"), *ends)
    resolved = [direct.checkpoint(eager=True)]
    if large.isEmpty():
        return _assemble(stats, resolved, keys, probs, names, ends)
    if each:
        v = by_group(v.join(F.broadcast(busy), shared, "left_semi"))
    targets = large.select(*keys, "_lo", "_hi", F.explode(wanted).alias("_k")) \
        .withColumn("_k", F.col("_k").cast("long")).withColumn("_off", F.lit(0).cast("long"))
    # Level 0: one histogram per large group, shared by its ranks.
    hist = (v.join(F.broadcast(large.select(*keys, "_lo", "_hi")), keys)
            .groupBy(*keys, _bin(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bl"), F.max("_v").alias("_bh")))
    active = _choose(hist, targets, keys, keys).checkpoint(eager=True)
    for level in range(max_levels):
        done = active.where((F.col("_lo") == F.col("_hi")) | (F.col("_c") <= gather_limit))
        const = done.where(F.col("_lo") == F.col("_hi")).select(*keys, "_k", F.col("_lo").alias("_val"))
        small = done.where(F.col("_lo") != F.col("_hi"))
        w = Window.partitionBy(*keys, "_k").orderBy("_v")
        gathered = (v.join(F.broadcast(small.select(*keys, "_k", "_lo", "_hi", "_off")), keys)
                    .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                    .withColumn("_r", F.row_number().over(w) - 1)
                    .where(F.col("_r") == F.col("_k") - F.col("_off"))
                    .select(*keys, "_k", F.col("_v").alias("_val")))
        resolved.append(const.unionByName(gathered).checkpoint(eager=True))
        active = active.join(done.select(*keys, "_k"), keys + ["_k"], "left_anti").checkpoint(eager=True)
        if active.isEmpty():
            break
        tk = keys + ["_k"]
        hist = (v.join(F.broadcast(active.select(*tk, "_lo", "_hi")), keys)
                .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                .groupBy(*tk, _bin(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("_b"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bl"), F.max("_v").alias("_bh")))
        active = _choose(hist, active.select(*tk, "_off"), keys, tk).checkpoint(eager=True)
    else:
        raise RuntimeError("quantile search did not converge")
    found = _assemble(stats, resolved, keys, probs, names, ends)
    if reach is None:
        return found
    found = found.checkpoint(eager=True)
    far = found.join(F.broadcast(large.select(*keys)), keys, "left_semi").select(*keys, names[0], names[-1])
    outer = v.join(F.broadcast(far), keys).groupBy(*keys).agg(
        *[e.alias(f"_{name}") for name, e in _ends(names[0], names[-1], reach).items()])
    return found.join(outer, keys, "left").select(
        *keys, "n", *names, *[F.coalesce(f"_{name}", name).alias(name) for name in ends])


def _interpolated(p: float, value_at: Callable[[Column], Column]) -> Column:
    """The value at position p * (n - 1), between the two values beside it."""
    pos = F.lit(p) * (F.col("n") - 1)
    below, above = (value_at(k.cast("long")) for k in (F.floor(pos), F.ceil(pos)))
    return below + (pos - F.floor(pos)) * (above - below)


def _ends(first: str, last: str, reach: float) -> dict[str, Column]:
    """Aggregates: the least and the greatest value within ``reach`` of the two quantiles."""
    span = F.lit(reach) * (F.col(last) - F.col(first))
    return {"low": F.min(F.when(F.col("_v") >= F.col(first) - span, F.col("_v"))),
            "high": F.max(F.when(F.col("_v") <= F.col(last) + span, F.col("_v")))}


def _assemble(stats: DataFrame, resolved: list[DataFrame], keys: list[str], probs: list[float],
              names: list[str], ends: Iterable[str]) -> DataFrame:
    vals = resolved[0]
    for r in resolved[1:]:
        vals = vals.unionByName(r, allowMissingColumns=True)
    m = vals.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_k", "_val"))).alias("_m"),
                                *[F.max(e).alias(e) for e in ends])
    cols = [_interpolated(p, lambda k: F.element_at("_m", k)).alias(name) for p, name in zip(probs, names)]
    return stats.join(m, keys).select(*keys, "n", *cols, *ends)


def _choose(hist: DataFrame, targets: DataFrame, keys: list[str], hist_keys: list[str]) -> DataFrame:
    """For each target rank, the bin holding it: new range [bin min, bin max], rows below added to the offset."""
    w = Window.partitionBy(*hist_keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w))
    j = cum.join(targets, hist_keys)
    hit = j.where((F.col("_cum") - F.col("_c") <= F.col("_k") - F.col("_off")) &
                  (F.col("_k") - F.col("_off") < F.col("_cum")))
    return hit.select(*keys, "_k", F.col("_bl").alias("_lo"), F.col("_bh").alias("_hi"), F.col("_c"),
                      (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_off"))
