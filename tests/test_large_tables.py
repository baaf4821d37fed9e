"""Jobs over many readings: no task gets more rows than its share, and nothing is stored or compared twice."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import profiles as P
from meterlake.operators import quantiles as Q
from meterlake.operators import series as S
from meterlake.operators.readings import distinct_readings


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.fixture
def hours(spark):
    """Made-up readings: 40 meters, 50 hours."""
    ts = F.expr("timestamp_ntz '2025-01-06 00:00:00' + make_dt_interval(0, cast(id % 50 as int))")
    return spark.range(2000).select((F.col("id") % 40).alias("meter_id"), ts.alias("ts"), F.col("id").alias("reading_id"),
                                    (F.col("id") % 7).cast("double").alias("energy_kwh"))


def test_each_reading_is_stored_once_for_all_its_segments(hours, monkeypatch):
    stored = []
    keep = P.materialize
    monkeypatch.setattr(P, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    found = P.box_stats(hours, {"all": F.lit(True), "odd": F.col("energy_kwh") % 2 == 1, "even": F.col("energy_kwh") % 2 == 0})
    assert found.where("segment = 'all'").agg(F.sum("n")).first()[0] == 2000
    assert stored[0].count() == 2000


def test_daily_profiles_are_spread_over_all_tasks(spark, hours):
    found = P.daily_profile_pivot(distinct_readings(hours))
    assert found.rdd.getNumPartitions() == _partitions(spark)
    assert found.count() == hours.select("meter_id", F.to_date("ts")).distinct().count()


def test_smoothed_series_are_spread_over_all_tasks(spark, hours):
    smoothed = S.exp_smoothing(S.hourly_series(hours))
    assert smoothed.rdd.getNumPartitions() == _partitions(spark)


def test_each_reading_is_dealt_out_once_for_all_its_segments(hours, monkeypatch):
    dealt = []
    deal = Q.spread
    for module in (P, Q):
        monkeypatch.setattr(module, "spread", lambda df, *keys: dealt.append(df.count()) or deal(df, *keys))
    P.box_stats(hours, {"all": F.lit(True), "odd": F.col("energy_kwh") % 2 == 1, "even": F.col("energy_kwh") % 2 == 0}).collect()
    assert dealt == [2000]


@pytest.mark.parametrize("limit", [20, 45, 1000])
def test_boxes_are_right_whether_ranked_directly_or_searched(spark, limit):
    """Made-up values: long tails, repeats, nulls, meters of unequal size and one whose values are all the same."""
    rng = np.random.default_rng(1)
    rows = [(m, float(v), ["all", "big" if v > 3 else "low"]) for m, size in enumerate([1, 2, 7, 40, 60, 300])
            for v in np.round(rng.standard_t(2, size) * 3, 1)]
    rows += [(9, 5.0, ["all", "big"])] * 50 + [(9, None, ["all"]), (None, 1.0, ["all"]), (8, 1.0, [])]
    df = spark.createDataFrame(rows, "meter long, v double, part array<string>").repartition(3)
    found = Q.exact_quantiles(df, ["meter", "part"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], bins=8, gather_limit=limit,
                              each="part", reach=1.5)
    groups = {}
    for meter, v, parts in rows:
        for part in parts if meter is not None and v is not None else []:
            groups.setdefault((meter, part), []).append(v)
    assert {(r.meter, r.part) for r in found.collect()} == set(groups)
    for r in found.collect():
        values = np.array(groups[r.meter, r.part])
        q1, q2, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        near = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        assert tuple(r)[2:] == pytest.approx((len(values), q1, q2, q3, near.min(), near.max()))


def test_boxes_over_all_readings_need_no_key(hours):
    found = P.box_stats(hours, {"all": F.lit(True), "none": F.lit(False)}, keys=[]).collect()
    assert [tuple(r) for r in found] == [("all", 2000, 1.0, 3.0, 5.0, 0.0, 6.0)]
