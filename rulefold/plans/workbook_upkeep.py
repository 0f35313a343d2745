"""Keep finished family workbooks in step with rules and values that are pulled later.

A finished workbook is known by its recorded name, '<family>.xlsx', and the time it was
written. ``squashed_rule_changes`` shows what that time's data and today's data squash to,
and where they differ. ``refresh_stale_workbooks`` squashes the families with later data
again and writes new versions of their workbooks.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.layouts import AIR, CSER, RuleLayout
from rulefold.operators import families as fm
from rulefold.operators import squash as sq
from rulefold.operators import workbooks as wb
from rulefold.operators.ordinal import number_within
from rulefold.plans.workbooks import LISTS, ORDER, layout_tables, sheets_of, squash_families
from rulefold.session import run_folder
from rulefold.sources.tables import Tables

# one row for each new version of a workbook: layout, output_name, written_at (its newest data) and folder
VERSIONS = "_versions"


def written_items(item_families: DataFrame, finished: DataFrame, layout: RuleLayout) -> DataFrame:
    """(item_number, family, written_at) of the families whose workbook is finished; its last version counts."""
    written = (finished.where(F.col("layout") == layout.name).groupBy("output_name")
               .agg(F.max("written_at").alias("written_at")))
    pairs = sq.item_family_pairs(item_families).withColumn("output_name", F.concat("family", F.lit(wb.SUFFIX)))
    return pairs.join(written, "output_name").drop("output_name")


def squashed_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """AIR rules of finished workbooks that are new, gone or used by other instances since the workbook was written.

    Both states are squashed in one plan, with the state as part of every key. An instance
    whose body changed leaves one rule and joins another. ``rule_id`` is the rule's id now,
    or the one it had if it is gone.
    """
    t = Tables(spark, folder)
    items = written_items(t.item_families, t.finished_outputs, AIR)
    keyed = sq.within_families(AIR, "state")
    states = F.when(F.col("pulled_at") > F.col("written_at"), F.array(F.lit("now"))).otherwise(
        F.array(F.lit("then"), F.lit("now")))
    rules, values = (fm.route(rows, items).withColumn("state", F.explode(states)) for rows in (t.air_rules, t.air_values))
    found = sq.with_body_id(sq.rule_instances(sq.rule_lines(rules, values, keyed), keyed)).drop("body")
    numbered = number_within(found, ["state", "family"], list(AIR.instance_key)).checkpoint()

    def only(state: str, column: str):
        return F.when(F.col("state") == state, F.col(column))

    ids = numbered.groupBy("family", "body_id").agg(
        F.min(only("then", "ordinal")).alias("id_then"), F.min(only("now", "ordinal")).alias("id_now"))
    moves = (numbered.groupBy("family", *AIR.instance_key)
             .agg(F.max(only("then", "body_id")).alias("left"), F.max(only("now", "body_id")).alias("joined"))
             .where(~F.col("left").eqNullSafe(F.col("joined")))
             .select("family", F.explode(F.array(F.struct(F.col("joined").alias("body_id"), F.lit(1).alias("added")),
                                                 F.struct(F.col("left").alias("body_id"), F.lit(0).alias("added")))).alias("move"))
             .select("family", "move.*").where("body_id is not null")
             .groupBy("family", "body_id").agg(F.count_if(F.col("added") == 1).alias("added"),
                                               F.count_if(F.col("added") == 0).alias("removed")))
    change = F.when(F.col("id_then").isNull(), "new").when(F.col("id_now").isNull(), "gone").otherwise("users")
    return moves.join(ids, ["family", "body_id"]).select(
        "family", change.alias("change"), F.coalesce("id_now", "id_then").alias("rule_id"), "added", "removed")


def _with_versions(spark: SparkSession, finished: DataFrame, out_dir: str) -> DataFrame:
    """The finished workbooks and the versions that earlier runs wrote below ``out_dir``."""
    columns = ["layout", "output_name", "written_at"]
    try:
        return finished.select(columns).union(spark.read.parquet(f"{out_dir}/{VERSIONS}").select(columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return finished.select(columns)


def _refresh(spark: SparkSession, t: Tables, finished: DataFrame, layout: RuleLayout, out_dir: str) -> DataFrame:
    items = written_items(t.item_families, finished, layout)
    rules, values = (rows.select("item_number", "pulled_at", F.lit(is_rule).alias("is_rule"))
                     for rows, is_rule in zip(layout_tables(t, layout), (True, False)))
    later = F.col("pulled_at") > F.col("written_at")
    stale = (fm.route(rules.union(values), items).groupBy("family")
             .agg(F.count_if(later & F.col("is_rule")).alias("new_rules"),
                  F.count_if(later & ~F.col("is_rule")).alias("new_values"), F.max("pulled_at").alias("newest"))
             .where("new_rules + new_values > 0").checkpoint())
    squashed = squash_families(t, layout, stale)
    version = f"{out_dir}/{layout.name}/{uuid.uuid4().hex}"
    wb.write_family_workbooks(squashed, sheets_of(layout), ORDER, version, families=stale.select("family"), lists=LISTS)
    (stale.select(F.lit(layout.name).alias("layout"), F.concat("family", F.lit(wb.SUFFIX)).alias("output_name"),
                  F.col("newest").alias("written_at"), F.lit(version).alias("folder"))
     .write.mode("append").parquet(f"{out_dir}/{VERSIONS}"))
    counts = squashed.groupBy("family").agg(F.count(F.lit(1)).alias("rows"))
    return stale.join(counts, "family", "left").select(
        F.lit(layout.name).alias("layout"), "family", "new_rules", "new_values", F.coalesce("rows", F.lit(0)).alias("rows"))


def refresh_stale_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write new versions of the finished workbooks whose rules or values were pulled after they were written.

    One row per stale workbook: the rows pulled later, and the squashed rows it has now. A new
    version gets a folder of its own below ``out_dir`` and replaces the old one once it is
    recorded in the table ``_versions`` there, which happens when it is complete; no older
    file is touched. A rerun with the same ``out_dir`` writes only what has newer data again.
    """
    out_dir = out_dir or run_folder(spark, "refresh_stale_workbooks")
    t = Tables(spark, folder)
    finished = _with_versions(spark, t.finished_outputs, out_dir).checkpoint()
    air, cser = (_refresh(spark, t, finished, layout, out_dir) for layout in (AIR, CSER))
    return air.union(cser)
