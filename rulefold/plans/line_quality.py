"""Data-quality jobs over rule lines and item numbers.

They find what exact-text processing would silently mishandle: lines that
cannot be placed in a rule, values that match no rule line, sequence texts
that are not plain integers, item numbers that are easily confused, and the
hot items that dominate the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.cells import seq_number, strip_leading_zeros
from rulefold.layouts import AIR, CSER
from rulefold.operators.squash import item_family_pairs
from rulefold.session import run_folder
from rulefold.sources.tables import Tables

RULE_TABLES = (("AIR", "air_rules", AIR), ("CSER", "cser_rules", CSER))
VALUE_TABLES = (("AIR", "air_rules", "air_values", AIR), ("CSER", "cser_rules", "cser_values", CSER))


def item_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Item numbers equal to another once trimmed and stripped of leading zeros."""
    t = Tables(spark, folder)
    sources = [t.air_rules.select("item_number"), t.cser_rules.select("item_number"),
               t.item_families.select("item_number"),
               t.master_extract.select(F.col("item_number_itm").alias("item_number")),
               t.macp_extract.select("item_number"), t.sar100_extract.select("item_number")]
    # distinct per source before the union keeps the union as small as the item universe
    items = reduce(DataFrame.unionByName, [s.where(F.col("item_number").isNotNull()).distinct()
                                           for s in sources]).distinct()
    items = items.withColumn("normalized", strip_leading_zeros("item_number"))
    shared = items.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return items.join(shared, "normalized").select("item_number", "normalized", "variants")


def seq_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and seq text: the parsed integer, whether the text is a plain integer, and rows."""
    t = Tables(spark, folder)
    out = None
    for name in ("air_rules", "air_values", "cser_rules", "cser_values"):
        counts = getattr(t, name).groupBy("seq").agg(F.count(F.lit(1)).alias("rows"))
        part = counts.select(F.lit(name).alias("table"), "seq", seq_number("seq").alias("parsed"), "rows")
        out = part if out is None else out.unionByName(part)
    plain = F.coalesce((F.col("parsed") >= 0) & (F.col("seq") == F.col("parsed").cast("string")), F.lit(False))
    return out.select("table", "seq", "parsed", plain.alias("plain"), "rows")


def second_item_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and second item number: referencing lines, items and rules.

    Lines are counted per (item, second item) before the family join; rule
    instances include the item, so per-item distinct counts add up exactly.
    """
    t = Tables(spark, folder)
    lines = t.air_rules.where(F.col("second_item_number").isNotNull() & F.col("item_number").isNotNull())
    rule = F.when(F.col("rule_no").isNotNull() & F.col("logic_type").isNotNull(),
                  F.struct("rule_no", "logic_type"))
    per_item = lines.groupBy("item_number", "second_item_number").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(rule).alias("rules"))
    joined = per_item.join(item_family_pairs(t.item_families), "item_number")
    return joined.groupBy("family", "second_item_number").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("items"),
        F.sum("rules").cast("bigint").alias("rules"))


def reject_reason(layout) -> F.Column:
    """The first check a rule line fails, or null when it can be squashed with a usable seq."""
    checks = [(F.col("item_number").isNull(), "null item_number"),
              (F.col("rule_no").isNull(), "null rule_no")]
    if "logic_type" in layout.instance_key:
        checks.append((F.col("logic_type").isNull(), "null logic_type"))
    checks.append((seq_number("seq").isNull(), "bad seq"))
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def rule_line_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule line of both layouts with its reject reason (null when accepted)."""
    t = Tables(spark, folder)
    out = None
    for layout_name, table, layout in RULE_TABLES:
        part = getattr(t, table).select(F.lit(layout_name).alias("layout"), "line_no", "item_number",
                                        reject_reason(layout).alias("reason"))
        out = part if out is None else out.unionByName(part)
    return out


def rule_line_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rule lines that squashing cannot place or whose seq is unusable, written beside the accepted.

    The lines are written once to ``<out_dir>/lines`` partitioned by
    ``accepted``; the result is the rejected partition read back.
    """
    out_dir = out_dir or run_folder(spark, "rule_line_rejects")
    (rule_line_reasons(spark, folder).withColumn("accepted", F.col("reason").isNull())
     .write.mode("errorifexists").partitionBy("accepted").parquet(f"{out_dir}/lines"))
    # read the partition value as text: its inferred type depends on session settings
    lines = spark.read.parquet(f"{out_dir}/lines")
    return (lines.where(F.lower(F.col("accepted").cast("string")) == "false")
            .select("layout", "line_no", "item_number", "reason"))


def _join_key(layout, prefix: str) -> list:
    """The layout's squash join key, seq as its integer value, columns prefixed."""
    return [(seq_number("seq") if k == "seq" else F.col(k)).alias(prefix + k) for k in layout.join_key]


def values_without_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Values rows matching no rules line on the squash key, null matching null."""
    t = Tables(spark, folder)
    out = None
    for layout_name, rules_name, values_name, layout in VALUE_TABLES:
        rules = getattr(t, rules_name).select(*_join_key(layout, "r_")).distinct()
        values = getattr(t, values_name).select("line_no", "item_number", "rule_no", *_join_key(layout, "v_"))
        cond = reduce(lambda a, b: a & b,
                      [F.col("v_" + k).eqNullSafe(F.col("r_" + k)) for k in layout.join_key])
        orphans = values.join(rules, cond, "left_anti")
        part = orphans.groupBy("line_no").agg(
            F.first("item_number").alias("item_number"), F.first("rule_no").alias("rule_no"),
            F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(layout_name).alias("layout"), "line_no", "item_number", "rule_no", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def heavy_items(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all AIR rule lines, with their line count.

    Counting per item is a map-side combined aggregation; the total is one
    scalar, so no row of the result depends on a global window.
    """
    rules = Tables(spark, folder).air_rules
    total = rules.count()
    per_item = rules.where(F.col("item_number").isNotNull()).groupBy("item_number").agg(
        F.count(F.lit(1)).alias("lines_estimate"))
    return per_item.where(F.col("lines_estimate") >= F.lit(min_share * total))
