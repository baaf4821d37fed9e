"""Outlier scoring: per-key z-scores and classification metrics of flags against labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import round_half_up


def zscores(df: DataFrame, key: str, cols: dict[str, str], k: float = 3.0) -> DataFrame:
    """z = (value - key mean) / key population deviation (null when the value is null or the deviation 0);
    is_flagged = 1 when any |z| > k.

    Means and deviations are a grouped aggregate joined back on the key, so a
    key holding many rows is combined map-side rather than windowed in one task.
    """
    stats = df.groupBy(key).agg(*[e for c in cols for e in (F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))])
    j = df.join(stats, key)
    zs = {name: F.when(F.col(f"_s_{c}") != 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
          for c, name in cols.items()}
    flag = F.lit(False)
    for z in zs.values():
        flag = flag | F.coalesce(F.abs(z) > k, F.lit(False))
    return j.withColumns(zs).withColumn("is_flagged", flag.cast("int"))


def classification_metrics(df: DataFrame, actual: str, predicted: str, digits: int = 4) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1, anomaly rate (0 for a zero denominator)."""
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    c = df.agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
               F.count_if(~a & ~p).alias("tn"), F.count_if(a & ~p).alias("fn"))

    def ratio(n: Column, d: Column) -> Column:
        return F.coalesce(F.try_divide(n, d), F.lit(0.0))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * prec * rec, prec + rec)
    return c.select("tp", "fp", "tn", "fn", *[round_half_up(x, digits).alias(n) for n, x in (
        ("accuracy", ratio(tp + tn, total)), ("precision", prec), ("recall", rec), ("f1", f1),
        ("anomaly_rate", ratio(tp + fp, total)))])
