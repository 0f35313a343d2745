"""Streams whose folders are still empty, or whose first file holds no row."""

import os
import time

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from rulefold.layouts import AIR
from rulefold.operators import squash
from rulefold.plans import reconciliation, squashing
from rulefold.sources.tables import Tables
from rulefold.streaming import jobs


@pytest.fixture()
def landing(spark, small, scratch):
    """Empty folders, and a function that lands a table's rows in one file."""
    t = Tables(spark, small)

    def land(table, rows=None):
        spark_rows = getattr(t, table) if rows is None else getattr(t, table).limit(rows)
        spark_rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")
        time.sleep(1.1)  # a stream takes files by their age

    for table in ("air_rules", "air_values", "master_extract", "macp_extract", "sar100_extract"):
        os.makedirs(f"{scratch}/{table}")
    return t, land


def test_squash_before_any_value_has_arrived(spark, small, scratch, landing):
    t, land = landing
    land("air_rules", rows=0)
    land("air_rules")
    run = lambda: jobs.squash_air(spark, f"{scratch}/air_rules", f"{scratch}/air_values", t.item_families, f"{scratch}/job",
                                  schemas=(t.air_rules.schema, t.air_values.schema))
    assert sorted(map(repr, rows_of(run()))) == sorted(map(repr, rows_of(squashing.squash_air_no_values(spark, small))))
    land("air_values")
    assert sorted(map(repr, rows_of(run()))) == sorted(map(repr, rows_of(squashing.squash_air(spark, small))))


def test_mismatch_report_while_extracts_are_missing(spark, small, scratch, landing):
    t, land = landing
    names = ("master_extract", "macp_extract", "sar100_extract")
    run = lambda: jobs.mismatch_report(spark, *(f"{scratch}/{n}" for n in names), f"{scratch}/job",
                                       schemas=tuple(getattr(t, n).schema for n in names))
    land("sar100_extract", rows=0)
    land("sar100_extract")
    assert run().count() == 0
    for name in names[:2]:
        land(name)
    assert sorted(map(repr, rows_of(run()))) == sorted(map(repr, rows_of(reconciliation.report_rows(spark, small))))


def test_split_before_any_value_has_arrived(spark, scratch, landing):
    t, land = landing
    land("air_rules")
    counts = jobs.family_split(spark, f"{scratch}/air_rules", f"{scratch}/air_values", t.item_families, t.family_batches,
                               f"{scratch}/job", schemas=(t.air_rules.schema, t.air_values.schema))
    assert {r.sheet for r in counts.collect()} == {"Rules"}


def test_a_batch_rebuilds_only_the_rule_instances_it_has_lines_of(spark, small, scratch, landing):
    t, land = landing
    run = lambda: jobs.squash_air(spark, f"{scratch}/air_rules", f"{scratch}/air_values", t.item_families, f"{scratch}/job",
                                  schemas=(t.air_rules.schema, t.air_values.schema))
    land("air_values")
    land("air_rules")
    run()
    one = t.air_rules.where("item_number is not null and rule_no is not null and logic_type is not null").limit(1).collect()
    late = spark.createDataFrame(one, t.air_rules.schema).withColumn("line_no", F.lit(10 ** 9).cast("bigint"))
    late.write.mode("append").parquet(f"{scratch}/air_rules")
    got = run()
    built = spark.read.parquet(f"{scratch}/job/state/instances").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert built[-1]["count"] == 1 and built[0]["count"] > 100
    want = squash.squash(t.air_rules.unionByName(late), t.air_values, t.item_families, AIR)
    assert sorted(map(repr, rows_of(got))) == sorted(map(repr, rows_of(want)))


def test_late_lines_of_a_large_batch_are_found_in_more_slices(spark, monkeypatch):
    """Each task sorts a slice, so a larger batch needs more of them; the latest pull time carries over."""
    monkeypatch.setattr(jobs, "ROWS_PER_SLICE", 100, raising=False)
    # made-up lines: each is pulled an hour after the one before it, but every tenth two days earlier
    rows = spark.range(1000).selectExpr(
        "id AS line_no", "timestamp_ntz'2026-01-01' + make_dt_interval(if(id % 10 = 9, -2, 0), cast(id AS int)) AS pulled_at")
    flagged = jobs.late_flags(rows.repartition(3), None)
    assert [r.line_no for r in flagged.where("late").orderBy("line_no").collect()] == list(range(9, 1000, 10))
    assert jobs._slices(rows) == 10


@pytest.fixture()
def large_item(spark, scratch):
    """Made-up rule lines that all belong to one item; no values."""
    lines = spark.range(1000).selectExpr("id AS line_no", "'i' AS item_number", "'P' AS logic_type",
                                         "timestamp_ntz'2026-01-05 00:00:00' AS pulled_at")
    lines.coalesce(1).write.parquet(f"{scratch}/rules")
    os.makedirs(f"{scratch}/values")
    return lines.schema, spark.createDataFrame([("i", "F")], "item_number string, configured_family string")


def test_a_large_family_is_split_by_several_tasks(spark, scratch, monkeypatch, large_item):
    schema, families = large_item
    monkeypatch.setattr(jobs, "ROWS_PER_SLICE", 100)
    found = jobs.family_split(spark, f"{scratch}/rules", f"{scratch}/values", families, families, f"{scratch}/job",
                              schemas=(schema, schema))
    assert found.count() == 1000
    files = spark.read.parquet(f"{scratch}/job/Rules").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 700


def test_counting_does_not_sort_the_lines_of_a_large_item(spark, scratch, monkeypatch, large_item):
    _, families = large_item
    plans = []

    def run(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(jobs, "run_available", run)
    counts = jobs.family_line_counts(spark, f"{scratch}/rules", families, f"{scratch}/job")
    assert [r.lines for r in counts.collect()] == [1000]
    assert "ShuffledHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
