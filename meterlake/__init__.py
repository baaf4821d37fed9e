"""meterlake: Spark-native analytics for building-meter and wearable telemetry.

Subpackages
-----------
sources    declared table schemas, readers and file sinks
functions  column expressions (calendar, numbers, text, JSON, encryption)
operators  DataFrame -> DataFrame building blocks (profiles, series, alerts,
           records, protection, models, forecasts, outliers)
plans      whole jobs over a folder of tables, one function per job
streaming  Structured Streaming forms of the ingest and alert jobs
"""

__version__ = "0.1.0"
