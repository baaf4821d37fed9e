"""Positions within long series without sorting a whole series in one task.

A row's position in its series (by time) is the number of earlier rows of the
same series.  Instead of one window over the whole series (one task holds all
of a hot meter's rows), rows are counted per (series, day); a running sum over
those small per-day counts gives each day's offset, and only the rows of one
series-day are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_positions(df: DataFrame, keys: list[str], order: list[str], bucket_of=None,
                     name: str = "pos") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``keys`` ordered by ``order``.

    ``bucket_of`` maps the first order column to a coarse, order-preserving
    bucket (default: its calendar date).  Ties in ``order`` must be broken by
    the caller (include a unique column) for positions to be deterministic.
    """
    first = F.col(order[0])
    bucket = bucket_of(first) if bucket_of else F.to_date(first)
    rows = df.withColumn("_bucket", bucket)
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    return (rows.join(offsets, keys + ["_bucket"])
            .withColumn(name, (F.col("_off") + F.row_number().over(w_in)).cast("int"))
            .drop("_bucket", "_off"))


def top_n_per_key(df: DataFrame, keys: list[str], order_desc: list[str], n: int, rank: str = "rank") -> DataFrame:
    """The ``n`` rows with the greatest ``order_desc`` per key, ``rank`` 1 for the greatest.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each map task forwards at most n rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def previous_in_series(df: DataFrame, keys: list[str], order: list[str], carry: dict[str, str],
                       bucket_of=None, within: float | None = None) -> DataFrame:
    """Attach columns of the previous row of the same key (by ``order``) without a whole-key window.

    Rows are bucketed by day of the first order column.  Within a (key, day) the
    previous row comes from ``lag``; the first row of a day takes the last row
    of the key's latest earlier day, found on the small per-(key, day) table.
    ``carry`` maps source columns to the names of the attached columns.

    ``within``: a previous row more than so many seconds earlier may count as none.  Then each row also goes, as a
    copy, to the day that begins within that time after it, and one pass over the rows finds every previous row.
    """
    if within is not None:
        return _previous_within(df, keys, order, carry, within)
    first = F.col(order[0])
    bucket = bucket_of(first) if bucket_of else F.to_date(first)
    rows = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    ordkey = F.struct(*[F.col(c) for c in order])
    last = (rows.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), ordkey).alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(w_b).alias("_carry"))
    out = rows.join(carried, keys + ["_bucket"], "left")
    is_first = F.row_number().over(w_in) == 1
    cols = {new: F.when(is_first, F.col("_carry")[src]).otherwise(F.lag(src).over(w_in))
            for src, new in carry.items()}
    return out.withColumns(cols).drop("_bucket", "_carry")


def _previous_within(df: DataFrame, keys: list[str], order: list[str], carry: dict[str, str], seconds: float) -> DataFrame:
    first = F.col(order[0])
    days = F.sequence(F.to_date(first), F.to_date(first + F.make_dt_interval(secs=F.lit(seconds))))
    # Outer, so that rows without a time stay.
    rows = df.select("*", F.explode_outer(days).alias("_bucket"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    out = rows.withColumns({new: F.lag(src).over(w) for src, new in carry.items()})
    return out.where(F.col("_bucket").eqNullSafe(F.to_date(first))).drop("_bucket")
