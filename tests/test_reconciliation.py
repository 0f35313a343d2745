import pytest

from oracle import assert_same
from rulefold.plans import reconciliation as plans
from rulefold.plans import reconciliation_sql as sql

CASES = [
    ("compare_all_sources", plans.compare_all_sources, sql.COMPARE_ALL_SOURCES),
    ("mismatch_report", plans.mismatch_report, sql.MISMATCH_REPORT),
    ("mismatch_report_macp", plans.mismatch_report_macp, sql.MISMATCH_REPORT_MACP),
    ("mismatch_by_field", plans.mismatch_by_field, sql.MISMATCH_BY_FIELD),
    ("mismatch_by_family", plans.mismatch_by_family, sql.MISMATCH_BY_FAMILY),
    ("mismatch_kinds", plans.mismatch_kinds, sql.MISMATCH_KINDS),
    ("source_coverage", plans.source_coverage, sql.SOURCE_COVERAGE),
    ("duplicate_item_rows", plans.duplicate_item_rows, sql.DUPLICATE_ITEM_ROWS),
    ("stocking_conflicts", plans.stocking_conflicts, sql.STOCKING_CONFLICTS),
    ("field_fill_rates", plans.field_fill_rates, sql.FIELD_FILL_RATES),
    ("obsolete_items", plans.obsolete_items, sql.OBSOLETE_ITEMS),
    ("extract_head", plans.extract_head, sql.EXTRACT_HEAD),
    ("short_row_rejects", plans.short_row_rejects, sql.SHORT_ROW_REJECTS),
    ("mismatch_chunks", plans.mismatch_chunks, sql.MISMATCH_CHUNKS),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, statement) > 0


def test_chunk_files_hold_every_mismatch_row_once(spark, small, scratch):
    import csv
    import glob
    import os

    out = os.path.join(scratch, "chunks")
    listing = plans.write_mismatch_chunks(spark, small, out, size=50).collect()
    files = sorted(glob.glob(os.path.join(out, "chunk_*.csv")))
    assert len(files) == len(listing) and {os.path.basename(f) for f in files} == {r.file for r in listing}
    seen = []
    for f in files:
        with open(f, newline="", encoding="utf-8") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == list(plans.REPORT_COLUMNS)
        seen += [tuple(r) for r in rows[1:]]
    want = [tuple("" if v is None else v for v in r) for r in plans.mismatch_report(spark, small).collect()]
    assert sorted(seen) == sorted(want)


def test_chunk_file_names_stay_valid():
    name = plans.chunk_file_name(3, "A/B 1", "Z%9")
    assert "/" not in name and name.startswith("chunk_000003_") and " " in name


def test_mismatch_report_writes_skipped_obsolete_rows(spark, small, scratch):
    import os

    out = os.path.join(scratch, "skipped")
    plans.mismatch_report(spark, small, skipped_dir=out).count()
    got = spark.read.parquet(out).select("source", "row_no", "item_number", "hidden")
    want = plans.obsolete_items(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_short_row_rejects_are_written_beside_clean_rows(spark, odd, scratch):
    import os

    out = os.path.join(scratch, "short")
    rejects = plans.short_row_rejects(spark, odd, out_dir=out)
    for source, table in (("master", "master_extract"), ("macp", "macp_extract"), ("sar100", "sar100_extract")):
        total = spark.read.parquet(os.path.join(odd, table + ".parquet")).count()
        clean = spark.read.parquet(os.path.join(out, source, "clean")).count()
        bad = rejects.where(f"source = '{source}'").count()
        assert clean + bad == total


def test_golden_record_prefers_confirmed_text(spark, monkeypatch):
    """Made-up extracts: a stale later Master row, a cut description, spaces, long codes, obsolete items."""
    import rulefold.plans.reconciliation as rp
    from rulefold.operators import reconcile as rc

    master = spark.createDataFrame(
        [(1, "A1", "S", "36.55", "Brass lev", "12345678901234567890123456789"),
         (2, "A1", "S", "36.55X", "Brass lever ", "12345678901234567890123456780"), (3, "B2", "O", "5", "", None)],
        "row_no bigint, item_number_itm string, stocking_type_code_stk string, last_cost_lcs string, "
        "description_dsc string, code_cod string")
    macp = spark.createDataFrame([(1, "A1", "S", "36.550", "brass lever")],
                                 "row_no bigint, item_number string, stocking_type_code string, last_cost string, "
                                 "description string")
    sar = spark.createDataFrame([(1, "A1", "S", "", "Brass lever"), (2, "C3", "P", "7", "Blue")],
                                "row_no bigint, item_number string, stocking_type_code string, last_cost string, "
                                "description string")
    exs = [rc.coded_extract("master", master, "item_number_itm", "stocking_type_code_stk"),
           rc.plain_extract("macp", macp), rc.plain_extract("sar100", sar)]
    monkeypatch.setattr(rp, "extracts", lambda spark, folder: exs)
    got = {r.item_number: r for r in rp.golden_item_record(spark, "unused").collect()}
    assert len(got) == 3
    a = got["A1"]
    assert (a.last_cost, a.last_cost_source) == ("36.55", "master")  # MACP confirms the value of the older row
    assert a.description == "Brass lever" and not a.obsolete
    assert a.code == "12345678901234567890123456789"  # codes that differ in late digits don't vote together
    assert got["B2"].obsolete and (got["B2"].description, got["B2"].description_source) == (None, None)
    assert (got["C3"].description, got["C3"].description_source) == ("Blue", "sar100")


def test_numbers_of_any_length_compare_exactly(spark):
    from rulefold.plans.reconciliation import mismatch_kind

    pairs = [("1", "1.0", "number"), ("-0", "0.00", "number"), ("007.50", "+7.5", "number"), ("100", "1", "value"),
             ("0.0000000000001", "0.0000000000002", "value"), ("-1", "1.0", "value"), (".5", "0.50", "number"),
             ("123456789012345678901234567890", "123456789012345678901234567891", "value"),
             ("123456789012345678901234567890", "123456789012345678901234567890.0", "number")]
    rows = spark.createDataFrame(pairs, "a string, b string, want string")
    got = rows.select(mismatch_kind(rows.a, rows.b).alias("kind"), "want").collect()
    assert [r.kind for r in got] == [r.want for r in got]


def test_golden_record_prefers_texts_that_end_as_usual(spark, monkeypatch):
    from rulefold.operators import reconcile as rc
    from rulefold.plans import reconciliation as rp

    # made-up items: forty sound ones, then a changed unit, a cut description, a cut price and a stale Master row
    sound = [(i, f"I{i}", "S", "KT" if i % 2 else "EA", "Brass lever", f"{i + 10}.25") for i in range(40)]
    layout = "row_no bigint, item_number string, stocking_type_code string, uom string, description string, cost string"
    master = sound + [(50, "A", "S", "KT", "Steel lever", "36.55"), (51, "B", "S", "EA", "Oak lever", "7.5"),
                      (52, "C", "S", "EA", "Oak lever", "8.10"), (53, "C", "S", "KT", "Old lever", "9.10")]
    sar = [(1, "A", "S", "KTX", "Steel lev", "36.5"), (2, "B", "S", "EAX", "Oak lever", "7.50")]
    macp = [(1, "A", "S", "KTX", "Steel lev", "36.5")]
    exs = [rc.plain_extract(n, spark.createDataFrame(r, layout)) for n, r in (("master", master), ("macp", macp), ("sar100", sar))]
    monkeypatch.setattr(rp, "extracts", lambda spark, folder: exs)
    got = {r.item_number: (r.uom, r.description, float(r.cost)) for r in rp.golden_item_record(spark, "unused").collect()}
    assert [got[i] for i in "ABC"] == [("KT", "Steel lever", 36.55), ("EA", "Oak lever", 7.5), ("EA", "Oak lever", 8.1)]
    assert got["I3"] == ("KT", "Brass lever", 13.25)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_mismatch_repairs(spark, request, which, scratch):
    from rulefold.plans import reconciliation as rp

    folder = request.getfixturevalue(which)
    repairs = rp.mismatch_repairs(spark, folder, out_dir=scratch + "/r")
    assert_same(repairs, folder, sql.MISMATCH_REPAIRS)
    # a report on the repaired extracts lacks the repaired mismatches and nothing else
    before = {tuple(r) for r in rp.report_rows(spark, folder).collect()}
    after = scratch + "/after"
    for table, path in (("master", "r/master"), ("sar100", "r/sar100")):
        spark.read.parquet(f"{scratch}/{path}").write.parquet(f"{after}/{table}_extract.parquet")
    spark.read.parquet(f"{folder}/macp_extract.parquet").write.parquet(f"{after}/macp_extract.parquet")
    done = {(r.item_number, r.field) for r in repairs.collect()}
    assert {tuple(r) for r in rp.report_rows(spark, after).collect()} == {r for r in before if r[:2] not in done}
    assert {tuple(r) for r in spark.read.parquet(scratch + "/r/undecided").collect()} == {r for r in before if r[:2] not in done}
