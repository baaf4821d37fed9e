"""Jobs over rows extracted from PDF meter reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import materialize
from meterlake.sources.files import clean_extracted_rows, write_csv
from meterlake.sources.paths import new_folder
from meterlake.sources.tables import read_table


def clean_export_rows(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Typed load series (ts, hour, load_mw) from extracted report rows, headers and fragments dropped.

    The series is also written as CSV files with a header row to ``out_path`` (default: a new folder).
    """
    series = materialize(clean_extracted_rows(read_table(spark, root, "export_rows")))
    write_csv(series, out_path or new_folder(spark, "export_series"))
    return series


CLEAN_EXPORT_ROWS_SQL = r"""SELECT row_id, file_name,
  CASE WHEN regexp_matches(cells[1], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
         OR regexp_matches(cells[1], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$')
       THEN try_cast(replace(cells[1], 'T', ' ') AS TIMESTAMP) END AS ts,
  CASE WHEN regexp_matches(cells[2], '^-?\d+$') THEN try_cast(cells[2] AS INTEGER) END AS hour,
  CASE WHEN regexp_matches(cells[3], '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN try_cast(cells[3] AS DOUBLE) END / 1000 AS load_mw
FROM export_rows
WHERE len(cells) >= 2 AND cells[1] IS NOT NULL
  AND NOT contains(cells[1], 'Date') AND NOT contains(cells[1], 'Time') AND NOT contains(cells[1], 'Timestamp')"""
