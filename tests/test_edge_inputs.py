"""Cases at the edge of what the jobs accept; all inputs are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.functions.text import with_json_object
from meterlake.operators.models import fit_ols
from meterlake.plans import forecasts, meter_profiles, outlier_models
from meterlake.sources.tables import read_table
from meterlake.streaming.common import stream_table


@pytest.mark.parametrize(("text", "valid"), [
    ('{"bpm": 70}', True), (' {"a": {"b": [1]}} \n', True), ("{}", True), ("{'bpm': 70}", False), ('{"bpm": 70} more', False),
    ('{"a": 1}] x', False), ('{"a": 1}} x', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1}, "b": {}', False),
    ("[]", False), ("7", False), ("", False), (None, False)])
def test_only_whole_json_objects_count(spark, text, valid):
    df = spark.createDataFrame([(text,)], "text string")
    assert with_json_object(df, "text", "fields").select(F.col("fields").isNotNull()).first()[0] == valid


def test_least_squares_with_features_of_very_different_scale(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 2)) * [1e6, 1]
    y = 3 + x @ [2e-6, 50.0]
    rows = spark.createDataFrame([(*map(float, a), float(a[1]), float(b)) for a, b in zip(x, y, strict=True)],
                                 "big double, small double, copy double, y double")
    assert np.allclose(fit_ols(rows, ["big", "small"], "y").first()["coefficients"], [2e-6, 50], rtol=1e-6)
    assert np.allclose(fit_ols(rows, ["small", "copy"], "y").first()["coefficients"], [25, 25], rtol=0.05)


def test_streams_read_folders_named_by_uri(spark, sf0001, scratch):
    read_table(spark, sf0001, "vital_events").repartition(3).write.parquet(os.path.join(scratch, "vital_events.parquet"))
    counts = []
    for i, root in enumerate((scratch, f"file://{scratch}")):
        stream = stream_table(spark, root, "vital_events").writeStream.trigger(availableNow=True).format("memory").queryName(f"seen{i}")
        stream.option("checkpointLocation", os.path.join(scratch, f"checkpoint{i}")).start().awaitTermination()
        counts.append(spark.table(f"seen{i}").count())
    assert counts == [read_table(spark, sf0001, "vital_events").count()] * 2


def test_every_meter_has_a_seasonal_forecast(spark, sf001):
    rows = forecasts.seasonal_forecast(spark, sf001)
    with_totals = meter_profiles.daily_totals(spark, sf001).where("energy_kwh is not null").select("meter_id").distinct()
    assert rows.count() == 14 * with_totals.count()
    assert rows.where("yhat is null or yhat_lower > yhat_upper").isEmpty()


def test_missing_sleep_hours_remove_no_sample(spark, sf001):
    samples = read_table(spark, sf001, "wellness_samples")
    expected = samples.groupBy("user_id").count().select(F.sum(F.greatest(F.col("count") - 12, F.lit(0)))).first()[0]
    assert outlier_models.sleep_samples(spark, sf001).count() == expected
