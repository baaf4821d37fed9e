"""The text operators applied to a folder of tables; every job takes (spark, root)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (byte_bpe, jaccard_join, language, line_dedup, maxscore, order_minhash, packing, quality, sharding,
                           token_files, vector_codes, warc)
from meterlake.llm.common import held_out, run_folder
from meterlake.session import materialize
from meterlake.sources.tables import table_path

#: A quality score from here on means a good text.
GOOD_QUALITY = 0.7
SEQUENCE_TOKENS = 2048


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def _word_model() -> str:
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again: counts and digests of both."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_bpe.encode_texts(_read(spark, root, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files with revisit records for repeated payloads, and list what they hold."""
    folder = run_folder(spark, "warc")
    warc.write_archives(_read(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it counts as good."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels").where(~held_out("doc_id"))
    score = quality.quality_score(spark, quality.fit_quality(docs, labels))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprint of every document and of an edited copy, with their likeness."""
    return order_minhash.fingerprint_edits(_read(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def training_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token files and list where every piece lies."""
    return token_files.write_token_files(_read(spark, root, "documents"), _word_model(), run_folder(spark, "tokens"),
                                         SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tokenise, cut and pack documents into sequences of ``SEQUENCE_TOKENS``."""
    pieces = materialize(packing.cut_tokens(docs, _word_model(), SEQUENCE_TOKENS))
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their place in as few training sequences as possible."""
    return pack_documents(spark, _read(spark, root, "documents"))


def shared_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that many documents share: line counts and a digest of what stays."""
    return line_dedup.drop_shared_lines(_read(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_model(docs: DataFrame) -> language.PieceModel:
    """Language model learned from the documents that are not held out."""
    vocabulary = language.read_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return language.fit_languages(docs.where(~held_out("doc_id")), vocabulary)


def text_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document with its probability."""
    docs = _read(spark, root, "documents")
    predict = language.identify(spark, language_model(docs))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), predict("text").alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


#: The same result in DuckDB's SQL.
NEAREST_VECTORS_SQL = """
with v as (select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as terms from embeddings
           where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
scores as (select q.vec_id as query_id, v.vec_id, list_inner_product(q.terms::double[], v.terms::double[])::bigint as score
           from v as q join v on q.vec_id <> v.vec_id where q.vec_id % 50 = 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id) as rank, vec_id, score
from scores qualify rank <= 5 order by all
"""


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all others."""
    vectors = maxscore.scaled_vectors(_read(spark, root, "embeddings"))
    return maxscore.search(vectors, vectors.where("id % 50 = 0"), k=5)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal or nearly equal, by shared runs of five words."""
    return jaccard_join.near_copy_groups(_read(spark, root, "documents"))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """All vectors as codes of 16 bytes, with their errors and the summed error of their label."""
    vectors = maxscore.scaled_vectors(_read(spark, root, "embeddings"), carry=("label",))
    coded, codebooks = vector_codes.compress(vectors, parts=16, entries=64, rounds=2)
    coded = materialize(coded)
    # One label may hold a large share of all vectors: its rows are spread over several join keys.
    spread = 64
    totals = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).alias("t"))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(spread)).cast("int")).alias("c")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return salted.join(totals, F.expr("c.label <=> t.label and c.salt = t.salt")).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to eight random shards of equal row counts, and list where each one lies."""
    docs = _read(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    return sharding.write_shards(docs, run_folder(spark, "shards"), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
