import os

import pytest
from pyspark.sql import functions as F


def _file(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)
    return folder


def test_report_from_files_takes_the_last_live_row(spark, scratch):
    from rulefold.plans.reconciliation import mismatch_report_from_files

    # made-up extracts: item 1 is repeated, item 2 is obsolete in its last row only
    master = _file(scratch + "/master", "m.csv", "item_number itm,stocking_type_code stk,hand hnd,glclass\n"
                   "1,S,L,g\n2,S, R,\n1,S,R,g\n2,O,L,g\n3,O,L,\n")
    macp = _file(scratch + "/macp", "c.csv", "item_number,stocking_type_code,hand\n1,S,L\n")
    sar = _file(scratch + "/sar", "s.csv", "item_number,stocking_type_code,hand\n1,S,R\n1,S,\n2,S,R\n")
    got = mismatch_report_from_files(spark, master, macp, sar, scratch + "/skipped").collect()
    assert sorted(map(tuple, got)) == [
        ("1", "", "glclass", "g", "<<DNE>>", "<<DNE>>"), ("1", "hand", "hnd", "R", "L", ""),
        ("2", "", "glclass", "", "<<DNE>>", "<<DNE>>"), ("2", "hand", "hnd", " R", "<<DNE>>", "R")]
    skipped = spark.read.parquet(scratch + "/skipped").select("source", "item_number", "hidden").collect()
    assert sorted(map(tuple, skipped)) == [("master", "2", True), ("master", "3", False)]
