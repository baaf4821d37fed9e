"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` is the folder of tables, which also holds
the quality labels.  ``run`` stores every stage's result as Parquet and hands it to the next.  Documents need unique ids;
empty tables give empty results, repeated texts are near copies, and further columns come along up to the last stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import jaccard_join, jobs, language, line_dedup, quality
from meterlake.llm.common import held_out, run_folder
from meterlake.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, null and empty texts among them; without labels keep all."""
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out("doc_id"))
    model = quality.fit_quality(docs, labels)
    return docs if model is None else docs.where(quality.quality_score(spark, model)("text") >= jobs.GOOD_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters; all others count as the likeliest of the learned languages and stay.

    Where no document names its language, there is nothing to learn and all stay.
    """
    model = jobs.language_model(docs)
    return docs.where(language.identify(spark, model)("text")["lang_pred"] != language.UNKNOWN) if model.langs else docs


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove long lines that many documents share; the documents stay, null texts as empty ones."""
    others = F.struct(*docs.columns).alias("others")
    kept = line_dedup.drop_shared_lines(docs.select("doc_id", "text", others), carry=("others",))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that are nearly equal, keep the one with the smallest id; texts without words all stay."""
    copies = jaccard_join.near_copy_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs, folder = spark.read.parquet(table_path(root, "documents")), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
