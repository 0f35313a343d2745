"""Family jobs: split the rule extracts by listed family and audit the family dimension.

Counting jobs aggregate per item first and join the (item, family) pairs
afterwards. A hot item (one item can hold a tenth of all rule lines) then
reaches the join as one row instead of millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.cells import fold_name
from rulefold.operators import families as fm
from rulefold.operators.squash import item_family_pairs
from rulefold.session import run_folder
from rulefold.operators.reconcile import chunk_items
from rulefold.sources.tables import Tables

LAYOUT_TABLES = {"AIR": ("air_rules", "air_values"), "CSER": ("cser_rules", "cser_values")}


def _per_item(rows: DataFrame, name: str) -> DataFrame:
    """Row count per non-null item number."""
    return rows.where(F.col("item_number").isNotNull()).groupBy("item_number").agg(
        F.count(F.lit(1)).alias(name))


def write_family_split(spark: SparkSession, folder: str, layout: str, out_dir: str | None = None) -> str:
    """Write the Rules and Values rows of every listed family of ``layout``; return the folder."""
    t = Tables(spark, folder)
    rules_name, values_name = LAYOUT_TABLES[layout]
    out_dir = out_dir or run_folder(spark, f"family_split_{layout.lower()}")
    pairs = fm.listed_pairs(t.item_families, t.family_batches)
    fm.write_split(getattr(t, rules_name), getattr(t, values_name), pairs, out_dir,
                   listed=fm.listed_families(t.family_batches))
    return out_dir


def _split_counts(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    out_dir = write_family_split(spark, folder, layout)
    parts = [fm.read_split(spark, out_dir, sheet).groupBy("family", "line_no")
             .agg(F.count(F.lit(1)).alias("rows")).select("family", F.lit(sheet).alias("sheet"),
                                                           "line_no", "rows")
             for sheet in (fm.RULES, fm.VALUES)]
    return parts[0].unionByName(parts[1])


def family_split_air(spark: SparkSession, folder: str) -> DataFrame:
    """Write the AIR split per listed family and count the written rows per line_no."""
    return _split_counts(spark, folder, "AIR")


def family_split_cser(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSER split per listed family and count the written rows per line_no."""
    return _split_counts(spark, folder, "CSER")


def family_split_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each listed family receives per layout and sheet (0 included) and its item count."""
    t = Tables(spark, folder)
    pairs = fm.listed_pairs(t.item_families, t.family_batches)
    per_item = None
    for layout, (rules_name, values_name) in LAYOUT_TABLES.items():
        for sheet, name in ((fm.RULES, rules_name), (fm.VALUES, values_name)):
            counts = _per_item(getattr(t, name), "rows").select(
                "item_number", F.lit(layout).alias("layout"), F.lit(sheet).alias("sheet"), "rows")
            per_item = counts if per_item is None else per_item.unionByName(counts)
    received = (per_item.join(pairs, "item_number")
                .groupBy("family", "layout", "sheet").agg(F.sum("rows").cast("bigint").alias("rows")))
    combos = F.array(*[F.struct(F.lit(lay).alias("layout"), F.lit(sh).alias("sheet"))
                       for lay in LAYOUT_TABLES for sh in (fm.RULES, fm.VALUES)])
    grid = (fm.listed_families(t.family_batches)
            .join(fm.family_item_counts(pairs), "family", "left")
            .select("family", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.inline(combos)))
    return grid.join(received, ["family", "layout", "sheet"], "left").select(
        "family", "layout", "sheet", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "items")


def family_batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and layout: families listed, finished and still pending."""
    t = Tables(spark, folder)
    listed = t.family_batches.select("batch_no", F.col("configured_family").alias("family")).distinct()
    layouts = F.array(*[F.lit(x) for x in LAYOUT_TABLES])
    per_layout = listed.select("batch_no", "family", F.explode(layouts).alias("layout"))
    done = None
    for layout in LAYOUT_TABLES:
        f = fm.finished_families(t.finished_outputs, layout).select("family", F.lit(layout).alias("layout"))
        done = f if done is None else done.unionByName(f)
    marked = per_layout.join(done.withColumn("_done", F.lit(1)), ["family", "layout"], "left")
    return marked.groupBy("batch_no", "layout").agg(
        F.count(F.lit(1)).alias("families"),
        F.count("_done").alias("finished")).select(
        "batch_no", "layout", "families", "finished",
        (F.col("families") - F.col("finished")).alias("pending"))


def unlisted_families(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension families that no batch lists, with their items and rule lines."""
    t = Tables(spark, folder)
    pairs = item_family_pairs(t.item_families).join(fm.listed_families(t.family_batches), "family", "left_anti")
    lines = (_per_item(t.air_rules, "air_lines")
             .join(_per_item(t.cser_rules, "cser_lines"), "item_number", "full"))
    joined = pairs.join(lines, "item_number", "left")
    return joined.groupBy("family").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("air_lines"), F.lit(0)).cast("bigint").alias("air_lines"),
        F.coalesce(F.sum("cser_lines"), F.lit(0)).cast("bigint").alias("cser_lines"))


def items_without_family(spark: SparkSession, folder: str) -> DataFrame:
    """Items with rule lines but no row in the family dimension, per layout."""
    t = Tables(spark, folder)
    known = t.item_families.select("item_number").distinct()
    out = None
    for layout, (rules_name, _) in LAYOUT_TABLES.items():
        part = (_per_item(getattr(t, rules_name), "lines").join(known, "item_number", "left_anti")
                .select(F.lit(layout).alias("layout"), "item_number", "lines"))
        out = part if out is None else out.unionByName(part)
    return out


def items_in_many_families(spark: SparkSession, folder: str) -> DataFrame:
    """Items assigned to two or more families, with the sorted family list."""
    pairs = item_family_pairs(Tables(spark, folder).item_families)
    return (pairs.groupBy("item_number")
            .agg(F.count(F.lit(1)).alias("families"), F.array_sort(F.collect_list("family")).alias("family_list"))
            .where(F.col("families") >= 2))


def family_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Family names equal to another name once trimmed and lower-cased."""
    t = Tables(spark, folder)
    dim = t.item_families.where(F.col("configured_family").isNotNull())
    in_dim = dim.groupBy(F.col("configured_family").alias("name")).agg(
        F.countDistinct("item_number").alias("items"))
    in_list = (t.family_batches.select(F.col("configured_family").alias("name")).distinct()
               .withColumn("listed", F.lit(True)))
    names = in_dim.join(in_list, "name", "full").withColumn("normalized", fold_name("name"))
    variants = names.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return names.join(variants, "normalized").select(
        "name", "normalized", "variants",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("listed", F.lit(False)).alias("listed"))


def pull_batches(spark: SparkSession, folder: str, size: int = 250) -> DataFrame:
    """The next items to pull from the source, in lists of ``size``: items of listed families without rule lines."""
    t = Tables(spark, folder)
    pulled = t.air_rules.select("item_number").union(t.cser_rules.select("item_number"))
    items = (fm.listed_pairs(t.item_families, t.family_batches).select("item_number").distinct()
             .join(pulled, "item_number", "left_anti"))
    numbered = chunk_items(items, size)
    # a list has at most ``size`` items
    return numbered.groupBy((F.col("chunk") + 1).alias("pull_no")).agg(
        F.count(F.lit(1)).alias("items"), F.array_join(F.array_sort(F.collect_list("item_number")), ";").alias("item_list"))
