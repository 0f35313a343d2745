"""Propose a configured family for items that carry AIR rules but have none.

Training items are items with rule instances and exactly one family. Their
instance bodies vote: a body used by training items of several families
gives each family the share of those items that belong to it. An unlabelled
item takes the family with the highest total vote over its distinct bodies;
``confidence`` is that total divided by the item's number of bodies. An item
whose bodies no training item uses falls back to single lines (the cells of
one body line, item-independent), then to the most common training family,
with confidence 0.

Everything is aggregations and equi-joins on the body or line; a popular
body is a hot key of map-side combined counts, never a collected group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.layouts import AIR
from rulefold.operators import squash as sq
from rulefold.sources.tables import Tables


def _votes(keys: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """(item_number, family, score, keys): votes of an item's distinct keys by training use."""
    use = train.groupBy(key, "family").agg(F.countDistinct("item_number").alias("_n"))
    total = use.groupBy(key).agg(F.sum("_n").alias("_t"))
    share = use.join(total, key).select(key, "family", (F.col("_n") / F.col("_t")).alias("_share"))
    per_item = keys.groupBy("item_number").agg(F.countDistinct(key).alias("keys"))
    return (keys.select("item_number", key).distinct().join(share, key)
            .groupBy("item_number", "family").agg(F.sum("_share").alias("score"))
            .join(per_item, "item_number"))


def _best(votes: DataFrame) -> DataFrame:
    # one row per (item, family) seen: a window over an item's candidate families is small
    w = Window.partitionBy("item_number").orderBy(F.col("score").desc(), F.col("family"))
    return (votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("item_number", "family", (F.col("score") / F.col("keys")).alias("confidence")))


def predict_families(instances: DataFrame, item_families: DataFrame, items: DataFrame) -> DataFrame:
    """(item_number, family, confidence) for every item of ``items``.

    ``instances`` holds item_number and body; ``item_families`` is the
    dimension used for training.
    """
    labels = (item_families.where(F.col("configured_family").isNotNull())
              .groupBy("item_number").agg(F.countDistinct("configured_family").alias("_k"),
                                          F.min("configured_family").alias("family"))
              .where(F.col("_k") == 1).select("item_number", "family"))
    inst = instances.select("item_number", F.xxhash64("body").alias("_bh"), "body")
    train = inst.join(labels, "item_number")
    ask = inst.join(items, "item_number", "left_semi")
    # the hash narrows the join key; the body itself keeps the match exact
    by_body = _best(_votes(ask.withColumn("body_key", F.struct("_bh", "body")),
                           train.withColumn("body_key", F.struct("_bh", "body")), "body_key"))
    lines_ask = ask.select("item_number", F.explode("body").alias("line"))
    lines_train = train.select("item_number", "family", F.explode("body").alias("line"))
    by_line = _best(_votes(lines_ask, lines_train, "line"))
    # the most common training family: one value, the argmax of a per-family count
    top = (labels.join(train.select("item_number").distinct(), "item_number", "left_semi")
           .groupBy("family").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("family")).first())
    prior = F.lit(top["family"] if top else None).cast("string")
    out = (items.join(by_body.withColumnsRenamed({"family": "_fb", "confidence": "_cb"}), "item_number", "left")
           .join(by_line.withColumnsRenamed({"family": "_fl", "confidence": "_cl"}), "item_number", "left"))
    return out.select("item_number",
                      F.coalesce("_fb", "_fl", prior).alias("family"),
                      F.when(F.col("_fb").isNotNull(), F.col("_cb"))
                       .when(F.col("_fl").isNotNull(), F.col("_cl")).otherwise(F.lit(0.0)).alias("confidence"))


def family_from_rules(spark: SparkSession, folder: str) -> DataFrame:
    """A proposed family and its confidence for each AIR item without a family row."""
    t = Tables(spark, folder)
    instances = sq.rule_instances(sq.rule_lines(t.air_rules, t.air_values, AIR), AIR)
    unlabelled = (t.air_rules.where(F.col("item_number").isNotNull()).select("item_number").distinct()
                  .join(t.item_families.select("item_number"), "item_number", "left_anti"))
    return predict_families(instances, t.item_families, unlabelled)
