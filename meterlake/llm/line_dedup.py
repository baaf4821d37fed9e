"""Removing lines that many documents share, such as navigation, licence notes and boilerplate."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters stripped at both ends of a line: ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without surrounding ASCII white space and with A-Z in lower case; other letters stay as they are."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove lines whose key has ``min_chars`` characters or more and occurs in ``min_docs`` documents or more.

    The document with the largest ``key`` among them keeps its copies.  One row per row of ``docs``: ``key``,
    ``text`` (what stays, joined by newlines), ``n_lines`` (before) and ``n_dropped``.  A null text counts as one
    empty line.  Rows that share a ``key`` count as one document; rows with a null ``key`` keep all lines and
    count for none.  Of the other columns, those named in ``carry`` come along.
    """
    text_of = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Rows that share a key are told apart by their texts when it comes to places.
    source = docs.select(F.col(key).alias("doc"), F.xxhash64(text_of).alias("version"), F.split(text_of, "\n").alias("lines"),
                         F.struct(*carry, F.lit(0)).alias("carried"))
    # One small row per document and long line, with its places; the grouping is read by both branches below.
    holders = (source.where("doc is not null").select("doc", "version", F.posexplode("lines").alias("place", "line"))
               .where(F.length(line_key(F.col("line"))) >= min_chars)
               .groupBy("doc", F.unhex(F.md5(line_key(F.col("line")))).alias("line"))
               .agg(F.collect_set(F.struct("version", "place")).alias("places")))
    shared = (holders.groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
              .where(F.col("n") >= min_docs).select("line", "keeper"))
    drops = (holders.join(shared, "line").where("doc < keeper")
             .groupBy("doc").agg(F.flatten(F.collect_list("places")).alias("drops")))
    own = F.filter("drops", lambda d: d["version"] == F.col("version"))
    placed = (source.join(drops, "doc", "left")
              .withColumn("drops", F.array_sort(F.transform(own, lambda d: d["place"]))))
    # What stays are the runs of lines between the dropped places.
    begin = lambda i: F.coalesce(F.get("drops", i - 1) + 1, F.lit(0))
    end = lambda i: F.coalesce(F.get("drops", i), F.size("lines"))
    runs = F.transform(F.sequence(F.lit(0), F.size("drops")), lambda i: F.slice("lines", begin(i) + 1, end(i) - begin(i)))
    kept = F.when(F.size("drops") > 0, F.flatten(runs)).otherwise(F.col("lines"))
    return (placed.select("doc", "carried", F.size("lines").alias("n_lines"), kept.alias("kept"))
            .select(F.col("doc").alias(key), F.array_join("kept", "\n").alias(text),
                    *(F.col("carried")[name].alias(name) for name in carry),
                    F.col("n_lines").cast("long"), (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped")))
