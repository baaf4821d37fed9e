"""Wearable readings: validation, stateless vital rules, jump detection and alert verdicts.

The same column expressions serve the batch jobs and the streaming job, so a
stream and a batch over the same events give the same verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import PLAIN_NUMBER
from meterlake.functions.text import with_json_object
from meterlake.operators.ranking import previous_in_series

# Default alert thresholds.
CRITICAL_BPM = 130.0
HIGH_BPM = 110.0
LOW_BPM = 45.0
LOW_SPO2 = 92.0
HIGH_TEMP_C = 38.0
JUMP_WINDOW_S = 30.0
JUMP_BPM = 35.0


def _fmt1(c: Column) -> Column:
    """Number printed with one decimal and no grouping, as Python's '{:.1f}'."""
    return F.call_function("format_number", c, F.lit("0.0"))


def _number(text: Column) -> Column:
    t = F.trim(text)
    v = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def validate_payloads(events: DataFrame, default_user: str = "anonymous", default_device: str = "unknown") -> DataFrame:
    """Parse raw JSON payloads into typed readings with a first error.

    One row per seq (the earliest received_at).  bpm is required; spo2 and
    temp_c are optional; numbers may be JSON numbers or strings holding a plain
    finite decimal number.
    """
    w = Window.partitionBy("seq").orderBy("received_at")
    e = events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return parse_payloads(e, default_user, default_device)


def parse_payloads(e: DataFrame, default_user: str = "anonymous", default_device: str = "unknown") -> DataFrame:
    e = with_json_object(e, "payload", "_m")
    is_obj = F.col("_m").isNotNull()
    raw = {f: F.element_at(F.col("_m"), F.lit(f)) for f in ("user_id", "device", "bpm", "spo2", "temp_c")}
    vals = {f: _number(raw[f]) for f in ("bpm", "spo2", "temp_c")}
    err = (F.when(~is_obj, F.lit("Payload must be a JSON object"))
           .when(raw["bpm"].isNull(), F.lit("Missing required field: bpm"))
           .when(vals["bpm"].isNull(), F.lit("Invalid numeric value for bpm"))
           .when(raw["spo2"].isNotNull() & vals["spo2"].isNull(), F.lit("Invalid numeric value for spo2"))
           .when(raw["temp_c"].isNotNull() & vals["temp_c"].isNull(), F.lit("Invalid numeric value for temp_c")))
    ok = err.isNull()
    return e.select(
        "seq", "ts", "received_at", "source",
        F.when(is_obj, F.coalesce(raw["user_id"], F.lit(default_user))).alias("user_id"),
        F.when(is_obj, F.coalesce(raw["device"], F.lit(default_device))).alias("device"),
        *[F.when(ok, vals[f]).alias(f) for f in ("bpm", "spo2", "temp_c")],
        ok.alias("valid"), err.alias("error"), "_m")


def vital_reasons(bpm="bpm", spo2="spo2", temp_c="temp_c", critical_bpm=CRITICAL_BPM, high_bpm=HIGH_BPM,
                  low_bpm=LOW_BPM, low_spo2=LOW_SPO2, high_temp=HIGH_TEMP_C) -> Column:
    """Ordered reasons of the five stateless rules (an array, empty when none fired)."""
    b, s, t = F.col(bpm), F.col(spo2), F.col(temp_c)

    def thr(x):
        return _fmt1(F.lit(float(x)))

    return F.array_compact(F.array(
        F.when(b >= critical_bpm, F.concat(F.lit("Critical BPM: "), _fmt1(b), F.lit(" >= "), F.lit(_int_text(critical_bpm)))),
        F.when((b >= high_bpm) & (b < critical_bpm),
               F.concat(F.lit("High BPM: "), _fmt1(b), F.lit(" >= "), F.lit(_int_text(high_bpm)))),
        F.when(b <= low_bpm, F.concat(F.lit("Low BPM: "), _fmt1(b), F.lit(" <= "), F.lit(_int_text(low_bpm)))),
        F.when(s.isNotNull() & (s < low_spo2),
               F.concat(F.lit("Low SpO2: "), _fmt1(s), F.lit("% < "), F.lit(_int_text(low_spo2)), F.lit("%"))),
        F.when(t.isNotNull() & (t >= high_temp),
               F.concat(F.lit("High temperature: "), _fmt1(t), F.lit("C >= "), thr(high_temp), F.lit("C"))),
    ))


def _int_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def severity(reasons: Column, critical: Column) -> Column:
    return F.when(critical, F.lit("critical")).when(F.size(reasons) > 0, F.lit("warning")).otherwise(F.lit("info"))


def apply_vital_rules(valid: DataFrame, critical_bpm: float = CRITICAL_BPM, **thresholds) -> DataFrame:
    """Add reasons, is_anomaly and severity from the five stateless rules."""
    r = vital_reasons(critical_bpm=critical_bpm, **thresholds)
    return (valid.withColumn("reasons", r)
            .withColumn("is_anomaly", (F.size("reasons") > 0).cast("int"))
            .withColumn("severity", severity(F.col("reasons"), F.col("bpm") >= critical_bpm)))


def jump_reason(jump: Column, gap: Column) -> Column:
    return F.concat(F.lit("Sudden BPM jump: "), _fmt1(jump), F.lit(" within "),
                    F.floor(gap).cast("long").cast("string"), F.lit("s"))


def with_previous_reading(valid: DataFrame, key: str = "user_id", within: float | None = None) -> DataFrame:
    """Attach the previous reading of the same user by (ts, seq): prev_seq, prev_ts, prev_bpm.

    With ``within``, a previous reading more than so many seconds earlier may be left out.
    """
    return previous_in_series(valid, [key], ["ts", "seq"], {"seq": "prev_seq", "ts": "prev_ts", "bpm": "prev_bpm"},
                              within=within)


def jump_columns(df: DataFrame, window_s: float = JUMP_WINDOW_S, min_jump: float = JUMP_BPM) -> DataFrame:
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    jump = F.abs(F.col("bpm") - F.col("prev_bpm"))
    fires = F.col("prev_seq").isNotNull() & (gap <= window_s) & (jump >= min_jump)
    return df.withColumns({"gap_seconds": gap, "jump": jump, "_fires": F.coalesce(fires, F.lit(False))})


def alert_verdicts(valid: DataFrame, critical_bpm: float = CRITICAL_BPM, window_s: float = JUMP_WINDOW_S,
                   min_jump: float = JUMP_BPM, keep: Sequence[str] = (), **thresholds) -> DataFrame:
    """All six rules: the stateless reasons followed by the jump reason when it fires.  Other columns stay if in ``keep``."""
    prev = jump_columns(with_previous_reading(valid, within=window_s), window_s, min_jump)
    rules = vital_reasons(critical_bpm=critical_bpm, **thresholds)
    reasons = F.when(F.col("_fires"), F.concat(rules, F.array(jump_reason(F.col("jump"), F.col("gap_seconds"))))) \
        .otherwise(rules)
    out = prev.withColumn("reasons", reasons)
    return out.select("seq", "ts", "user_id", "device", "bpm", "spo2", "temp_c", "source",
                      (F.size("reasons") > 0).cast("int").alias("is_anomaly"), "reasons",
                      severity(F.col("reasons"), F.col("bpm") >= critical_bpm).alias("severity"), *keep)
