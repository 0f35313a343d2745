"""Squashing jobs and the body analytics built on them.

Every job takes a SparkSession and a folder of tables and returns a lazy
DataFrame. Bodies are identified inside a family by ``rule_id`` (the least
ordinal of their instances), so analytics past the first grouping key on
small integers instead of whole bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.layouts import AIR, CSER, RuleLayout
from rulefold.operators import squash as sq
from rulefold.sources.tables import Tables


def _tables(spark: SparkSession, folder: str, layout: RuleLayout) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, folder)
    return (*((t.air_rules, t.air_values) if layout is AIR else (t.cser_rules, t.cser_values)), t.item_families)


def _instances(spark: SparkSession, folder: str, layout: RuleLayout = AIR) -> DataFrame:
    return sq.squash_instances(*_tables(spark, folder, layout), layout)[0]


def _family_instances(spark: SparkSession, folder: str) -> DataFrame:
    """AIR instances of each family without numbers, for questions that need no rule ids."""
    rules, values, families = _tables(spark, folder, AIR)
    found = sq.with_body_id(sq.rule_instances(sq.rule_lines(rules, values, AIR), AIR)).drop("body")
    return found.join(sq.item_family_pairs(families), "item_number")


def _squash(spark: SparkSession, folder: str, layout: RuleLayout, with_values: bool = True) -> DataFrame:
    rules, values, families = _tables(spark, folder, layout)
    return sq.squash(rules, values if with_values else None, families, layout)


def squash_air(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct AIR rule bodies per family, one row per body line, with their users."""
    return _squash(spark, folder, AIR).select(
        "family", "rule_id", "line", *AIR.body_cells,
        "first_part", "rule_numbers", "part_numbers", "number_of_appearances")


def squash_cser(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct CSER rule bodies per family, one row per body line, with their users."""
    return _squash(spark, folder, CSER).select(
        "family", "rule_id", "line", *CSER.body_cells,
        "first_part", "rule_numbers", "part_numbers", "number_of_appearances")


def squash_air_no_values(spark: SparkSession, folder: str) -> DataFrame:
    """AIR squashing for families whose Values sheet is empty: no join, segment_value ''."""
    return _squash(spark, folder, AIR, with_values=False).select(
        "family", "rule_id", "line", *AIR.body_cells,
        "first_part", "rule_numbers", "part_numbers", "number_of_appearances")


def squash_cser_no_values(spark: SparkSession, folder: str) -> DataFrame:
    """CSER squashing for families whose Values sheet is empty: no join, segment_value ''."""
    return _squash(spark, folder, CSER, with_values=False).select(
        "family", "rule_id", "line", *CSER.body_cells,
        "first_part", "rule_numbers", "part_numbers", "number_of_appearances")


def rule_instances_air(spark: SparkSession, folder: str) -> DataFrame:
    """Each AIR rule instance with its ordinal, line count and ordered body."""
    instances, found = sq.squash_instances(*_tables(spark, folder, AIR), AIR, bodies=True)
    return sq.with_bodies(instances, found).select(
        "family", "item_number", "rule_no", "logic_type", "ordinal", "lines", "body")


def air_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Instances joined to their body's rule_id and use count (all instance columns kept)."""
    return sq.membership(_instances(spark, folder))


def rule_membership_air(spark: SparkSession, folder: str) -> DataFrame:
    """Every AIR rule instance mapped to the squashed rule (rule_id) it uses."""
    return air_membership(spark, folder).select(
        "family", "item_number", "rule_no", "logic_type", "rule_id", "number_of_appearances")


def rule_membership_cser(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSER rule instance mapped to the squashed rule (rule_id) it uses."""
    return sq.membership(_instances(spark, folder, CSER)).select(
        "family", "item_number", "rule_no", "rule_id", "number_of_appearances")


def air_body_summary(spark: SparkSession, folder: str, bodies: bool = True) -> DataFrame:
    """One row per (family, body) without the item lists; the ``body`` itself only if asked for."""
    instances, found = sq.squash_instances(*_tables(spark, folder, AIR), AIR, bodies)
    summary = sq.body_summary(instances, with_lists=False)
    return sq.with_bodies(summary, found) if bodies else summary


def rule_frequency_rank_air(spark: SparkSession, folder: str) -> DataFrame:
    """Each family's distinct AIR rules ranked by how many instances use them."""
    ranked = sq.frequency_rank(air_body_summary(spark, folder, bodies=False))
    return ranked.select("family", "rule_id", "lines", "number_of_appearances", "frequency_rank")


def family_rule_stats(spark: SparkSession, folder: str, layout: RuleLayout = AIR) -> DataFrame:
    """Per family: lines, instances, items, distinct bodies, reused bodies and reuse ratio."""
    inst = _instances(spark, folder, layout)
    per_family = inst.groupBy("family").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("instances"),
        F.countDistinct("item_number").alias("items"))
    bodies = sq.body_summary(inst, with_lists=False).groupBy("family").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.count(F.when(F.col("number_of_appearances") >= 2, True)).alias("reused_bodies"))
    return (per_family.join(bodies, "family")
            .withColumn("reuse_ratio", F.col("instances") / F.col("bodies"))
            .select("family", "lines", "instances", "items", "bodies", "reused_bodies", "reuse_ratio"))


def family_rule_stats_cser(spark: SparkSession, folder: str) -> DataFrame:
    """family_rule_stats over the CSER layout."""
    return family_rule_stats(spark, folder, CSER)


def top_rules_per_family(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most used AIR rules of each family, ties broken by rule_id.

    ``row_number() <= k`` lets Spark insert a partial per-partition group limit
    before the shuffle, so a large family sends at most k rows per map task.
    """
    summary = air_body_summary(spark, folder, bodies=False)
    w = Window.partitionBy("family").orderBy(F.col("number_of_appearances").desc(), F.col("rule_id"))
    return (summary.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("family", F.col("rank").cast("int").alias("rank"), "rule_id",
                    "number_of_appearances", "lines", "first_part"))


def unrouted_rules(spark: SparkSession, folder: str, routed: tuple[str, ...] = ("P", "C")) -> DataFrame:
    """Per family, AIR bodies whose logic type reaches no workbook sheet."""
    inst = _instances(spark, folder).withColumn(
        "unrouted", ~F.coalesce(F.col("logic_type").isin(*routed), F.lit(False)))
    # the logic type is a cell of every body line, so a body has exactly one
    summary = inst.groupBy("family", "body_id").agg(
        F.count(F.lit(1)).alias("number_of_appearances"), F.first("unrouted").alias("unrouted"))
    bodies = summary.groupBy("family").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.count(F.when(F.col("unrouted"), True)).alias("unrouted_bodies"),
        F.coalesce(F.sum(F.when(F.col("unrouted"), F.col("number_of_appearances"))), F.lit(0))
         .cast("bigint").alias("unrouted_instances"))
    items = inst.groupBy("family").agg(
        F.countDistinct(F.when(F.col("unrouted"), F.col("item_number"))).alias("unrouted_items"))
    return bodies.join(items, "family").select(
        "family", "bodies", "unrouted_bodies", "unrouted_instances", "unrouted_items")


def item_rule_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and item: instances, distinct bodies, and bodies no other item uses."""
    m = air_membership(spark, folder)
    users = m.groupBy("family", "rule_id").agg(F.countDistinct("item_number").alias("users"))
    per_item_body = m.groupBy("family", "item_number", "rule_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_item_body.join(users, ["family", "rule_id"])
    return joined.groupBy("family", "item_number").agg(
        F.sum("n").cast("bigint").alias("instances"),
        F.count(F.lit(1)).alias("bodies"),
        F.count(F.when(F.col("users") == 1, True)).alias("own_bodies"))


def identical_rule_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Items of a family carrying exactly the same set of AIR rule bodies.

    A set is known by its size and the sums of its bodies' two hashes, which add up
    wherever the rules of an item lie, so no task gathers the rules of a large item.
    """
    bodies = (_family_instances(spark, folder).select("family", "item_number", "body_id").distinct())
    part = lambda name: F.sum(F.col("body_id")[name].cast("decimal(38,0)")).alias(name)
    sets = bodies.groupBy("family", "item_number").agg(F.count(F.lit(1)).alias("size"), part("a"), part("b"))
    groups = sets.groupBy("family", "size", "a", "b").agg(
        F.min("item_number").alias("group_item"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return sets.join(groups, ["family", "size", "a", "b"]).select(
        "family", "item_number", "group_item", "group_size")


def shared_rules_across_families(spark: SparkSession, folder: str) -> DataFrame:
    """AIR bodies that occur in two or more families, with their total use."""
    summary = air_body_summary(spark, folder, bodies=False)
    spread = summary.groupBy("body_id").agg(
        F.count(F.lit(1)).alias("families"),
        F.sum("number_of_appearances").cast("bigint").alias("total_appearances")
    ).where(F.col("families") >= 2)
    return summary.join(spread, "body_id").select("family", "rule_id", "families", "total_appearances")


def order_variant_rules(spark: SparkSession, folder: str) -> DataFrame:
    """AIR bodies holding the same lines as another body of the family in another order."""
    summary = air_body_summary(spark, folder).select(
        "family", "rule_id", F.array_sort("body").alias("line_multiset"))
    groups = summary.groupBy("family", "line_multiset").agg(
        F.min("rule_id").alias("group"), F.count(F.lit(1)).alias("variants")
    ).where(F.col("variants") >= 2)
    return summary.join(groups, ["family", "line_multiset"]).select(
        "family", "rule_id", "group", "variants")


def approx_distinct_bodies(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per family: exact instance count and a HyperLogLog estimate of distinct bodies.

    One aggregation with map-side sketches; no body is shuffled.
    """
    inst = _family_instances(spark, folder)
    return inst.groupBy("family").agg(
        F.count(F.lit(1)).alias("instances"),
        F.approx_count_distinct("body_id.a", rsd).alias("bodies_estimate"))


def lines_per_instance_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per family: instance count and approximate p50, p90, p99 of lines per instance."""
    inst = _family_instances(spark, folder)
    q = F.percentile_approx("lines", [0.5, 0.9, 0.99], accuracy)
    return inst.groupBy("family").agg(F.count(F.lit(1)).alias("instances"), q.alias("_q")).select(
        "family", "instances",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"))
