import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from rulefold.functions.cells import seq_number
from rulefold.layouts import AIR
from rulefold.plans import families, families_sql


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,statement", [
    (families.pull_batches, families_sql.PULL_BATCHES)])
def test_matches_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, statement)


@pytest.fixture()
def folder(spark, scratch):
    """Made-up rules: items A and B share one of two lines, C has its own; A and B are obsolete."""
    texts = ["parent_segment", *AIR.rules_cells]

    def line(n, item, rule_no, seq, **cells):
        return (n, item, rule_no, "P", seq, *[cells.get(c) for c in texts])

    rules = [line(1, "A", 1, "10", select_value="F26"), line(2, "A", 1, "20", derived_calculation="SEG(40)='F12' or 'F12', 'x"),
             line(3, "B", 7, "10", select_value="F26"), line(4, "B", 7, "20", derived_calculation="SEG(40)='F12' or 'F12', 'x"),
             line(5, "C", 1, "10", select_value="F1")]
    layout = "line_no bigint, item_number string, rule_no bigint, logic_type string, seq string, "
    tables = {"air_rules": (rules, layout + ", ".join(f"{c} string" for c in texts)),
              "air_values": ([(1, "C", 1, "P", "10.0", None, "red")], layout + "parent_segment string, segment_value string"),
              "item_families": ([(i, "FAM") for i in ("A", "B", "C", "C")], "item_number string, configured_family string"),
              "master_extract": ([("A", "O"), ("B", "O"), ("B", "O"), ("C", "O"), ("C", None)],
                                 "item_number_itm string, stocking_type_code_stk string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_only_numbers_are_sequence_numbers(spark):
    # made-up sequence texts
    cases = {"10": 10, " 10.0 ": 10, "1e2": 100, "-3.9": -3, ".5": 0, "12D": None, "0x1p3": None, "12f": None, "NaN": None,
             "": None, "1,0": None, "10\n": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", seq_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases
