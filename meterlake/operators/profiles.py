"""Load profiles, contrasts and distribution figures.

Every aggregation here is a grouped aggregate with map-side partial
aggregation, so a meter that sends a large share of all rows is combined on
the map side before the shuffle.  Zero-filled grids (24 hours, 7 days, 7 x 24)
are produced per key from the small aggregated table by a lookup map, with no
join against the readings.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import hour_of, is_lunch, weekday_of, with_period_flags
from meterlake.functions.numeric import round_half_up
from meterlake.session import materialize, spread


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def partial_sums(df: DataFrame, keys, buckets: dict[str, Column], value: str = "energy_kwh") -> DataFrame:
    """Per keys and buckets: sum and count of non-null ``value`` and the row count.

    These three are additive, so they can be re-combined at a coarser level
    (meter -> building) without touching the readings again.
    """
    return (df.groupBy(*_cols(keys), *[c.alias(n) for n, c in buckets.items()])
            .agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"), F.count(F.lit(1)).alias("_rows")))


def roll_up(sums: DataFrame, keys, buckets: list[str]) -> DataFrame:
    """Re-combine partial sums at the level ``keys`` + ``buckets``."""
    return (sums.groupBy(*_cols(keys), *buckets)
            .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"), F.sum("_rows").alias("_rows")))


def fill_grid(sums: DataFrame, keys, grid: dict[str, list[int]], digits: int | None = 2,
              fill: bool = True) -> DataFrame:
    """Turn partial sums into means over a complete grid of bucket values.

    With ``fill`` every key gets every grid cell; cells without values get mean 0
    and row count 0.  Without it only cells that have a value are returned.
    """
    keys = _cols(keys)
    names = list(grid)

    def mean(s, n):
        m = F.try_divide(s, n)
        return round_half_up(m, digits) if digits is not None else m

    if not fill:
        return (sums.where(F.col("_cnt") > 0)
                .select(*keys, *names, mean(F.col("_sum"), F.col("_cnt")).alias("mean_kwh"),
                        F.col("_rows").alias("readings")))
    cell = F.struct(*[F.col(n) for n in names])
    per_key = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(cell, F.struct("_sum", "_cnt", "_rows")))).alias("_m"))
    combos = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, vals)])
              for vals in product(*grid.values())]
    exploded = per_key.select(*keys, "_m", F.explode(F.array(*combos)).alias("_cell"))
    stats = F.element_at(F.col("_m"), F.col("_cell"))
    return exploded.select(
        *keys, *[F.col("_cell")[n].alias(n) for n in names],
        F.coalesce(mean(stats["_sum"], stats["_cnt"]), F.lit(0.0)).alias("mean_kwh"),
        F.coalesce(stats["_rows"], F.lit(0)).cast("long").alias("readings"))


HOURS = list(range(24))
WEEKDAYS = list(range(7))


def hourly_profile(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh",
                   fill: bool = True, digits: int = 2) -> DataFrame:
    """Mean ``value`` by hour of day per key, 24 rows per key when ``fill``."""
    sums = partial_sums(df, keys, {"hour": hour_of(ts)}, value)
    return fill_grid(sums, keys, {"hour": HOURS}, digits, fill)


def weekday_profile(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh",
                    fill: bool = True, digits: int = 2) -> DataFrame:
    sums = partial_sums(df, keys, {"weekday": weekday_of(ts)}, value)
    return fill_grid(sums, keys, {"weekday": WEEKDAYS}, digits, fill)


def group_profile(df: DataFrame, lookup: DataFrame, group: str, grid: dict[str, list[int]],
                  buckets: dict[str, Column], on: str = "meter_id", value: str = "energy_kwh",
                  digits: int = 2) -> DataFrame:
    """Zero-filled mean grid per group (building, zone, ...) of a lookup table.

    Readings are first reduced per (meter, bucket); only that small table is
    joined to the lookup (inner join: meters missing from it are left out) and
    re-combined per group.
    """
    sums = partial_sums(df, on, buckets, value)
    by_group = roll_up(sums.join(lookup.select(on, group), on, "inner"), group, list(grid))
    return fill_grid(by_group, group, grid, digits, True)


def lunch_surge(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh",
                hours: tuple[int, int] = (12, 14), baseline: str = "weekday_other") -> DataFrame:
    """Weekday lunch mean minus a baseline mean, per key, rounded to 2 decimals.

    ``baseline='weekday_other'`` uses weekday rows outside lunch; ``'all'``
    uses every row.
    """
    lunch = is_lunch(ts, hours) == 1
    v = F.col(value)
    if baseline == "weekday_other":
        base = F.avg(F.when((weekday_of(ts) < 5) & ~lunch, v))
    elif baseline == "all":
        base = F.avg(v)
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    out = df.groupBy(*_cols(keys)).agg(F.avg(F.when(lunch, v)).alias("lunch_mean"), base.alias("baseline_mean"))
    return out.withColumn("surge", round_half_up(F.col("lunch_mean") - F.col("baseline_mean"), 2))


def segment_contrast(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh") -> DataFrame:
    """Weekday vs weekend (with the weekend dip in percent), dark vs light, Sunday vs overall."""
    v = F.col(value)
    flags = with_period_flags(df.select(*_cols(keys), ts, value), ts)
    out = flags.groupBy(*_cols(keys)).agg(
        F.avg(F.when(F.col("weekday") < 5, v)).alias("weekday_mean"),
        F.avg(F.when(F.col("weekday") >= 5, v)).alias("weekend_mean"),
        F.avg(F.when(F.col("is_dark") == 1, v)).alias("dark_mean"),
        F.avg(F.when(F.col("is_dark") == 0, v)).alias("light_mean"),
        F.avg(F.when(F.col("weekday") == 6, v)).alias("sunday_mean"),
        F.avg(v).alias("overall_mean"))
    dip = F.try_divide(F.col("weekday_mean") - F.col("weekend_mean"), F.col("weekday_mean")) * 100
    return out.select(*_cols(keys), "weekday_mean", "weekend_mean",
                      F.when(F.col("weekday_mean") != 0, dip).alias("weekend_dip_pct"),
                      "dark_mean", "light_mean", "sunday_mean", "overall_mean")


def peak_hours(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh") -> DataFrame:
    """Busiest and quietest hour of day per key; ties go to the lower hour."""
    means = (df.where(F.col(value).isNotNull())
             .groupBy(*_cols(keys), hour_of(ts).alias("hour")).agg(F.avg(value).alias("m")))
    return means.groupBy(*_cols(keys)).agg(
        F.max_by("hour", F.struct(F.col("m"), -F.col("hour"))).alias("peak_hour"),
        F.max("m").alias("peak_mean"),
        F.min_by("hour", F.struct(F.col("m"), F.col("hour"))).alias("quiet_hour"),
        F.min("m").alias("quiet_mean"))


def exact_quantiles(df: DataFrame, keys, value: str, probs: list[float], names: list[str],
                    materialize: bool = True, each: str | None = None, reach: float | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n-1), and n.

    Found by histogram narrowing (:mod:`meterlake.operators.quantiles`), so no
    group's values are ever held by one task.
    """
    from meterlake.operators.quantiles import exact_quantiles as narrowed
    keys = _cols(keys)
    if not keys:
        out = narrowed(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, names, materialize=materialize)
        return out.drop("_all")
    return narrowed(df, keys, value, probs, names, materialize=materialize, each=each, reach=reach)


def approx_quantiles(df: DataFrame, keys, value: str, probs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about n/accuracy)."""
    v = F.col(value)
    out = (df.where(v.isNotNull()).groupBy(*_cols(keys))
           .agg(F.count(v).alias("n"),
                F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q")))
    return out.select(*_cols(keys), "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def box_stats(df: DataFrame, segments: dict[str, Column], keys="meter_id", value: str = "energy_kwh") -> DataFrame:
    """Quartiles and 1.5 IQR whiskers per key and segment.

    ``segments`` maps a segment name to a boolean condition; a row may belong to
    several segments.  Each row is stored once with the names of its segments, and
    the quantile search finds the whiskers where it ranks the rows.
    """
    keys = _cols(keys)
    if not keys:
        return box_stats(df.withColumn("_all", F.lit(0)), segments, "_all", value).drop("_all")
    seg_arr = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in segments.items()]), lambda x: x.isNotNull())
    stored = materialize(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), seg_arr.alias("segment")))
    q = exact_quantiles(stored, keys + ["segment"], "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                        materialize=False, each="segment", reach=1.5)
    return q.withColumnsRenamed({"low": "whisker_low", "high": "whisker_high"})


def daily_profile_pivot(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh") -> DataFrame:
    """One row per key and date, h00..h23 = mean of the hour, 0 where empty."""
    keys = _cols(keys)
    # Dealt out by day once, so that both groupings find their rows together.
    days = spread(df.select(*keys, F.to_date(ts).alias("day"), hour_of(ts).alias("hour"), value), *keys, "day")
    sums = partial_sums(days, keys, {"day": F.col("day"), "hour": F.col("hour")}, value)
    cols = [F.coalesce(F.max(F.when(F.col("hour") == h, F.try_divide(F.col("_sum"), F.col("_cnt")))),
                       F.lit(0.0)).alias(f"h{h:02d}") for h in HOURS]
    return sums.groupBy(*keys, "day").agg(*cols)
