"""Exactly-once bookkeeping for ``foreachBatch`` jobs.

A micro-batch writes everything it produces below ``<name>/batch_id=<N>``
with overwrite. Structured Streaming replays an unfinished batch with the same
id and the same rows after a restart, so the replay overwrites the same
folders and nothing is counted twice. The batch's last write is its commit
marker; readers use committed batches only, so a batch cut off half-way is
invisible until its replay completes.

Results that are recomputed per key (a family, an item) are kept as a log:
each batch writes the new rows of the keys it touched and the touched keys
themselves. The current result of a key is its rows from the latest
committed batch that touched it (merge on read), so a batch writes data in
proportion to what it changed, never a full copy of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

COMMITS = "_commits"
# Item buckets of accumulated rows: a batch reads back only the buckets of the items it touched.
BUCKETS = 64


def bucket_of(item: str | Column) -> Column:
    """The accumulation bucket of an item number."""
    c = F.col(item) if isinstance(item, str) else item
    return F.pmod(F.xxhash64(c), F.lit(BUCKETS)).cast("int")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, bucket_item: str | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of table ``name``, replacing an earlier attempt.

    With ``bucket_item`` the rows are also partitioned by the bucket of that
    item column, so readers can prune to the buckets they need.
    """
    writer = df.write.mode("overwrite")
    if bucket_item is not None:
        writer = df.withColumn("bucket", bucket_of(bucket_item)).write.mode("overwrite").partitionBy("bucket")
    writer.parquet(f"{root}/{name}/batch_id={batch_id}")


def buckets_of(items: DataFrame, item: str) -> list[int]:
    """The buckets holding ``items`` (at most BUCKETS values, so collecting them is bounded)."""
    return sorted(r[0] for r in items.select(bucket_of(item)).distinct().collect() if r[0] is not None)


def read_accumulated(spark: SparkSession, root: str, name: str, upto: int, buckets: list[int],
                     schema: StructType) -> DataFrame:
    """Accumulated rows of batches up to ``upto`` in the given buckets (partition pruning), bucket dropped.

    A table without any row so far has no files, so its ``schema`` is given.
    """
    bucketed = StructType([*schema.fields, StructField("bucket", IntegerType())])
    rows = read_batches(spark, root, name, bucketed, committed_only=False, upto=upto)
    return rows.where(F.col("bucket").cast("int").isin(buckets)).drop("bucket", "batch_id")


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark ``batch_id`` complete; written after every other output of the batch."""
    write_batch(spark.range(1).select(F.lit(batch_id).cast("bigint").alias("committed")), root, COMMITS, batch_id)


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType | None,
                 committed_only: bool = True, upto: int | None = None) -> DataFrame:
    """All batches of table ``name`` with their ``batch_id``.

    Without a ``schema`` it is read from the files, and the table must exist;
    with one, a table not written yet reads as empty.
    """
    path = f"{root}/{name}"
    try:
        if schema is None:
            df = spark.read.parquet(path)
        else:
            df = spark.read.schema(StructType(list(schema.fields)).add("batch_id", LongType())).parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], StructType(list(schema.fields)).add("batch_id", LongType()))
    df = df.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    if upto is not None:
        df = df.where(F.col("batch_id") <= upto)
    if committed_only:
        df = df.join(committed(spark, root), "batch_id", "left_semi")
    return df


def committed(spark: SparkSession, root: str) -> DataFrame:
    """batch_id of every committed batch."""
    try:
        return spark.read.parquet(f"{root}/{COMMITS}").select(F.col("batch_id").cast("bigint")).distinct()
    except AnalysisException:
        return spark.createDataFrame([], "batch_id bigint")


def latest_per_key(spark: SparkSession, root: str, log: str, touched: str, keys: Sequence[str],
                   log_schema: StructType | None = None, key_schema: StructType | None = None) -> DataFrame:
    """The current result of a keyed log: each key's rows from its latest committed touching batch."""
    marks = read_batches(spark, root, touched, key_schema)
    latest = marks.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, root, log, log_schema)
    return rows.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a prepared ``writeStream`` over all data available now and wait for it.

    Progress is kept in ``checkpoint``: a second call with the same checkpoint
    resumes after the last committed batch.
    """
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
