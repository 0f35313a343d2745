"""Streaming jobs: keep rule and extract results current while extracts arrive.

Every job reads a folder that receives Parquet files (one per delivery) as a
file stream, keeps its progress in a checkpoint folder and runs until all
files present have been consumed (``availableNow``); calling it again with the
same folders resumes after the last committed batch. Each returns its current
result as a DataFrame.

* ``family_line_counts`` is a native streaming aggregation (state in the
  checkpoint, complete output mode); late rows update their own hour.
* ``family_split`` appends routed rows through the file sink, whose commit
  log makes every row land once.
* ``pull_progress``, ``squash_air`` and ``mismatch_report`` need order or all
  rows of a key (a rule instance, an item), so they run per micro-batch with ``foreachBatch``
  and the exactly-once bookkeeping of ``rulefold.streaming.batches``. Their
  accumulated rows are partitioned by item bucket, so a batch reads back only
  the buckets of the items it has to recompute.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.layouts import AIR
from rulefold.operators import families as fm
from rulefold.operators import reconcile as rc
from rulefold.operators import squash as sq
from rulefold.session import shared_root
from rulefold.streaming.batches import (buckets_of, commit, latest_per_key, read_accumulated, read_batches,
                                        run_available, write_batch)

LATE_AFTER = "24 hours"
# a task sorts a slice of a batch, so the rows of a slice are bounded
ROWS_PER_SLICE = 500_000
# the start of a pull's hour, without a detour through the session's time zone
HOUR = "pulled_at - make_dt_interval(0, 0, extract(MINUTE FROM pulled_at), extract(SECOND FROM pulled_at))"


def read_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                schema: StructType | None = None) -> DataFrame:
    """A file stream over ``source_dir``, taking files oldest first, ``files_per_batch`` at a time.

    Without a ``schema`` it is taken from the files, so one must have arrived.
    """
    schema = schema or spark.read.parquet(source_dir).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _slices(rows: DataFrame) -> int:
    least = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return max(least, math.ceil(rows.count() / ROWS_PER_SLICE))


# ---------------------------------------------------------------------------
# pull progress

def late_flags(rows: DataFrame, carried_max, late_after: str = LATE_AFTER) -> DataFrame:
    """Add ``late``: pulled_at more than ``late_after`` before the latest pull time of all earlier lines.

    Earlier lines are those of previous batches (``carried_max``, their
    greatest pull time) and those of this batch with a smaller line_no. The
    running maximum is computed in line_no range slices: within a slice by a
    window, across slices from the small table of slice maxima, so no task
    holds the whole batch.
    """
    spark = rows.sparkSession
    shared_root(spark)
    slices = _slices(rows)
    ranged = (rows.repartitionByRange(slices, "line_no")
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("_slice").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.repartition(slices, "_slice").withColumn("_local", F.max("pulled_at").over(before))
    slice_max = ranged.groupBy("_slice").agg(F.max("pulled_at").alias("_smax"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # one row per slice: a window over it is tiny
    carry = slice_max.select("_slice", F.max("_smax").over(earlier).alias("_carry"))
    prev = F.greatest(F.col("_local"), F.col("_carry"),
                      F.lit(carried_max).cast(rows.schema["pulled_at"].dataType))
    return (local.join(carry, "_slice")
            .withColumn("late", F.coalesce(F.col("pulled_at") < prev - F.expr(f"INTERVAL {late_after}"),
                                           F.lit(False)))
            .drop("_slice", "_local", "_carry"))


def pull_progress(spark: SparkSession, rules_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per UTC day of pulled_at: lines, distinct items and late lines, kept current over the stream."""
    root = f"{out_dir}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.select("line_no", "item_number", "pulled_at")
        bounds = rows.agg(F.min("line_no").alias("min_line"), F.max("line_no").alias("max_line"),
                          F.max("pulled_at").alias("max_pulled")).collect()[0]
        if bounds["min_line"] is None:
            commit(s, root, batch_id)
            return
        bounds_schema = rows.select(F.col("line_no").alias("min_line"), F.col("line_no").alias("max_line"),
                                    F.col("pulled_at").alias("max_pulled")).schema
        seen = read_batches(s, root, "bounds", bounds_schema, upto=batch_id - 1).agg(
            F.max("max_line").alias("max_line"), F.max("max_pulled").alias("max_pulled")).collect()[0]
        if seen["max_line"] is not None and bounds["min_line"] <= seen["max_line"]:
            raise ValueError(f"batch {batch_id} starts at line {bounds['min_line']}, not after line "
                             f"{seen['max_line']}: lines must arrive in line_no order")
        flagged = late_flags(rows, seen["max_pulled"])
        day = F.to_date("pulled_at").alias("day")
        write_batch(flagged.groupBy(day).agg(F.count(F.lit(1)).alias("lines"),
                                             F.count(F.when(F.col("late"), True)).alias("late_lines")),
                    root, "days", batch_id)
        write_batch(rows.where(F.col("item_number").isNotNull()).select(day, "item_number").distinct(),
                    root, "day_items", batch_id)
        write_batch(s.createDataFrame([(bounds["min_line"], bounds["max_line"], bounds["max_pulled"])],
                                      bounds_schema), root, "bounds", batch_id)
        commit(s, root, batch_id)

    run_available(read_stream(spark, rules_dir, files_per_batch).writeStream.foreachBatch(handle),
                  f"{out_dir}/checkpoint")
    return current_pull_progress(spark, out_dir)


def current_pull_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    root = f"{out_dir}/state"
    days = read_batches(spark, root, "days", None).groupBy("day").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("late_lines").cast("bigint").alias("late_lines"))
    items = read_batches(spark, root, "day_items", None).groupBy("day").agg(
        F.countDistinct("item_number").alias("items"))
    return days.join(items, "day", "left").select(
        "day", "lines", F.coalesce("items", F.lit(0)).alias("items"), "late_lines")


# ---------------------------------------------------------------------------
# hourly family counts

def family_line_counts(spark: SparkSession, rules_dir: str, item_families: DataFrame, out_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Lines per (family, logic type, hour of pulled_at), a streaming aggregation joined to the static dimension."""
    root = f"{out_dir}/state"
    # hashed, as a sort of the stream would hold all lines of a large item in one task
    pairs = sq.item_family_pairs(item_families).hint("shuffle_hash")
    lines = read_stream(spark, rules_dir, files_per_batch).where(F.col("item_number").isNotNull())
    counts = (lines.join(pairs, "item_number")
              .groupBy("family", "logic_type",
                       F.expr(HOUR).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("lines")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # complete mode: every batch carries the whole current result
        write_batch(batch, root, "snapshots", batch_id)
        commit(batch.sparkSession, root, batch_id)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(handle), f"{out_dir}/checkpoint")
    return current_family_line_counts(spark, out_dir)


def current_family_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    snaps = read_batches(spark, f"{out_dir}/state", "snapshots", None)
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(last, "batch_id", "left_semi").select("family", "logic_type", "window_start", "lines")


# ---------------------------------------------------------------------------
# family split

def family_split(spark: SparkSession, rules_dir: str, values_dir: str, item_families: DataFrame,
                 batches: DataFrame, out_dir: str, files_per_batch: int = 1,
                 schemas: tuple[StructType, StructType] | None = None) -> DataFrame:
    """Append rule and value rows to the per-family datasets as they arrive; count rows per line.

    With the ``schemas`` of rules and values, either folder may still be empty.
    """
    # hashed, as a sort of the stream would hold all lines of a large item in one task
    pairs = fm.listed_pairs(item_families, batches).hint("shuffle_hash")
    queries = []
    for sheet, source, schema in zip((fm.RULES, fm.VALUES), (rules_dir, values_dir), schemas or (None, None)):
        lines = read_stream(spark, source, files_per_batch, schema)
        # a task sorts what it writes by family, so large families are dealt out in runs of lines
        tasks = max(1, math.ceil(spark.read.schema(lines.schema).parquet(source).count() / ROWS_PER_SLICE))
        routed = (lines.join(pairs, "item_number").withColumn("family_part", F.col("family"))
                  .repartition(tasks, "family_part", F.floor(F.col("line_no") / ROWS_PER_SLICE)))
        query = (routed.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{out_dir}/{sheet}").partitionBy("family_part")
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/{sheet}")
                 .trigger(availableNow=True).start())
        queries.append(query)
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return split_line_counts(spark, out_dir)


def split_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    # the columns are named, as a sheet without rows has no file to take them from
    parts = []
    for sheet in (fm.RULES, fm.VALUES):
        lines = spark.read.schema("family string, line_no bigint").parquet(f"{out_dir}/{sheet}")
        # nearly every line is a group of its own, so the groups of a task are bounded too
        tasks = max(1, math.ceil(lines.count() / ROWS_PER_SLICE))
        parts.append(lines.repartition(tasks, "family", "line_no").groupBy("family", "line_no")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select("family", F.lit(sheet).alias("sheet"), "line_no", "rows"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# squash

def squash_air(spark: SparkSession, rules_dir: str, values_dir: str, item_families: DataFrame,
               out_dir: str, files_per_batch: int = 1,
               schemas: tuple[StructType, StructType] | None = None) -> DataFrame:
    """Squashed AIR rules kept current: each batch rebuilds only the rule instances it has lines of.

    Rules and values arrive as one unioned stream. A batch appends its rows to
    the accumulated lines and logs the new bodies of the instances they belong
    to, built from all lines of these instances so far. Families, ordinals and
    lists are worked out from the latest bodies when the result is read. With the
    ``schemas`` of rules and values, either folder may still be empty.
    """
    root = f"{out_dir}/state"
    key = AIR.instance_key
    rules, values = (read_stream(spark, path, files_per_batch, schema)
                     for path, schema in zip((rules_dir, values_dir), schemas or (None, None)))
    rules_schema, values_schema = rules.schema, values.schema
    both = rules.withColumn("_side", F.lit("rules")).unionByName(
        values.withColumn("_side", F.lit("values")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(batch.where(F.col("_side") == "rules").select(*rules_schema.names), root, "acc_rules", batch_id,
                    bucket_item="item_number")
        write_batch(batch.where(F.col("_side") == "values").select(*values_schema.names), root, "acc_values", batch_id,
                    bucket_item="item_number")
        touched = batch.select(*key).dropna().distinct().checkpoint()
        buckets = buckets_of(touched, "item_number")
        acc_rules, acc_values = (
            read_accumulated(s, root, name, batch_id, buckets, schema).join(touched, list(key), "left_semi")
            for name, schema in (("acc_rules", rules_schema), ("acc_values", values_schema)))
        write_batch(sq.rule_instances(sq.rule_lines(acc_rules, acc_values, AIR), AIR), root, "instances", batch_id)
        commit(s, root, batch_id)

    run_available(both.writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    return current_squash_air(spark, item_families, out_dir)


def current_squash_air(spark: SparkSession, item_families: DataFrame, out_dir: str) -> DataFrame:
    """The squashed rules as of the last committed batch, under the given families."""
    log = read_batches(spark, f"{out_dir}/state", "instances", None)
    latest = log.groupBy(*AIR.instance_key).agg(F.max_by(F.struct("lines", "body"), "batch_id").alias("_latest"))
    return sq.squash_bodies(latest.select(*AIR.instance_key, "_latest.*"), item_families, AIR)


# ---------------------------------------------------------------------------
# mismatch report

MASTER_ITEM, MASTER_STOCK = "item_number_itm", "stocking_type_code_stk"


def mismatch_report(spark: SparkSession, master_dir: str, macp_dir: str, sar100_dir: str, out_dir: str,
                    files_per_batch: int = 1, schemas: tuple[StructType, ...] | None = None) -> DataFrame:
    """Master against SAR100 mismatch report kept current: each batch re-reports the items it touched.

    The three extracts arrive as one unioned stream. A batch appends its rows
    to the accumulated rows of their source, then rebuilds the report rows of
    every item it touched from all accumulated rows of those items, so a later
    row replaces an earlier one and an obsolete row never hides a live one. With the
    ``schemas`` of the three extracts, any of their folders may still be empty.
    """
    root = f"{out_dir}/state"
    sources = {"master": master_dir, "macp": macp_dir, "sar100": sar100_dir}
    streams = {k: read_stream(spark, path, files_per_batch, schema)
               for (k, path), schema in zip(sources.items(), schemas or (None, None, None))}
    layouts = {k: df.schema for k, df in streams.items()}
    both = None
    for k, df in streams.items():
        tagged = df.withColumn("_source", F.lit(k))
        both = tagged if both is None else both.unionByName(tagged, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        item_cols = {"master": MASTER_ITEM, "macp": "item_number", "sar100": "item_number"}
        for k in sources:
            write_batch(batch.where(F.col("_source") == k).select(*layouts[k].names), root, f"acc_{k}", batch_id,
                        bucket_item=item_cols[k])
        item = F.coalesce(F.col(MASTER_ITEM), F.col("item_number"))
        touched = batch.select(item.alias("_item")).distinct().checkpoint()
        buckets = buckets_of(touched, "_item")

        def acc(k: str, item_col: str) -> DataFrame:
            rows = read_accumulated(s, root, f"acc_{k}", batch_id, buckets, layouts[k])
            return rows.join(touched, rows[item_col] == touched["_item"], "left_semi")

        master = rc.coded_extract("master", acc("master", MASTER_ITEM), MASTER_ITEM, MASTER_STOCK)
        macp = rc.plain_extract("macp", acc("macp", "item_number"))
        sar100 = rc.plain_extract("sar100", acc("sar100", "item_number"))
        report = rc.differences(master, [macp, sar100], rc.field_codes(master), "master", "sar100")
        write_batch(report.select("item_number", "field", "code", "master", "macp", "sar100"), root, "log", batch_id)
        write_batch(touched.select(F.col("_item").alias("item_number")), root, "touched", batch_id)
        commit(s, root, batch_id)

    run_available(both.writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    return latest_per_key(spark, root, "log", "touched", ["item_number"], None, None)
