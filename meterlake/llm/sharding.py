"""Random training shards by a two-pass external shuffle.

The first pass scatters all rows over buckets that fit in memory, by a seeded hash of their keys.  The second shuffles
every bucket (Fisher-Yates, Spark's ``shuffle``) and writes it.  The buckets in a row are one random order of the whole
table, which is cut into equal shards.  Everything runs as SQL functions inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Text that a bucket may hold, in UTF-8 bytes; a task keeps a few copies of it in memory.
BUCKET_BYTES = 16 << 20


def write_shards(docs: DataFrame, folder: str, shards: int = 8, seed: int = 0, key: str = "doc_id", text: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``docs`` to ``folder`` in random order, as Parquet folders ``shard=0`` and up; returns them.

    Shards differ by one row at most; with fewer rows than shards, some stay empty.  Rows keep their columns and get
    ``slot``, their place in the shard from 0 on; columns of ``docs`` named ``shard`` or ``slot`` are replaced.  The same
    rows, seed and settings give the same buckets.  ``key`` tells rows apart: rows that share one, or have none, lie
    in one bucket, though not side by side.  Texts may be null or of any length.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(F.col(text)))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int").alias("bucket")

    # A bucket's first place in the order of all rows travels with its rows, as a row of its own.
    counts = docs.groupBy(bucket).agg(F.count("*").alias("n"))
    starts = counts.selectExpr("bucket", "sum(n) over (order by bucket) - n as start")
    scattered = docs.select(bucket, F.col(key).alias("key"), F.struct(*columns).alias("row")).unionByName(
        starts, allowMissingColumns=True)
    shuffled = (scattered.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "key")
                .groupBy("bucket").agg(F.max("start").alias("start"), F.collect_list("row").alias("rows"))
                .select("start", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
                .select("row.*", (F.col("start") + F.col("place")).alias("slot")))
    shard = F.expr(f"cast(({shards} * slot + {shards - 1}) div {max(rows, 1)} as int)")
    (shuffled.withColumn("shard", shard).withColumn("slot", F.expr(f"slot - shard * {rows} div {shards}"))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
    return read_shards(docs.sparkSession, folder, docs.select(columns).schema)


def read_shards(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    """The rows that ``write_shards`` has written, given the schema of the original columns."""
    return spark.read.schema(StructType([*columns, StructField("slot", LongType()), StructField("shard", IntegerType())])).parquet(folder)
