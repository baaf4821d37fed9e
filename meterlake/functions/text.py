"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's str.strip() removes all leading/trailing white space; Spark's trim only spaces.
_WS = r"^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$"


def strip(c) -> Column:
    """Remove all leading and trailing white space (tabs and newlines too)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _WS, "")


def norm_label(c) -> Column:
    """Trimmed, lower-cased label: ' ADMIN Block ' -> 'admin block'."""
    return F.lower(strip(c))


def with_json_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the text's fields as a map of strings, ``name``; null unless the whole text is one JSON object.

    The parser stops quietly after a complete value, so the text is read inside an array and inside an object:
    whatever follows the value breaks one of them.  Both readings leave a one-element ``explode``: the optimizer moves
    neither filters nor copies of the parser through it, so each text is parsed once however often ``name`` is used.
    """
    text = F.col(text)
    fields, strict = "map<string,string>", {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{fields}>", strict)
    nested = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"struct<value:{fields}>", strict)
    read = df.select("*", F.explode(F.array(F.struct(listed.alias("listed"), nested["value"].alias("nested")))).alias("_read"))
    whole = (F.size("_read.listed") == 1) & F.col("_read.nested").isNotNull()
    return read.withColumn(name, F.when(whole, F.col("_read.listed")[0])).drop("_read")


def blank_to_null(c: Column) -> Column:
    return F.when(strip(c) == "", F.lit(None)).otherwise(c)
