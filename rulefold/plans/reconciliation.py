"""Reconciliation jobs over the Master, MACP and SAR100 item extracts."""

from __future__ import annotations

import csv
import io
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.cells import ABSENT
from rulefold.operators import reconcile as rc
from rulefold.operators.squash import item_family_pairs
from rulefold.session import run_folder, stored
from rulefold.sources.delimited import read_text, write_delimited
from rulefold.sources.files import publish, safe_name
from rulefold.sources.tables import Tables

MASTER, MACP, SAR100 = "master", "macp", "sar100"
CHUNK_SIZE = 5000
# how many times as common another text's ending must be for a related text to count as spoiled
USUAL = 10


def extracts(spark: SparkSession, folder: str) -> tuple[rc.Extract, rc.Extract, rc.Extract]:
    """The three extracts: Master with coded headers, MACP and SAR100 with plain ones."""
    t = Tables(spark, folder)
    master = rc.coded_extract(MASTER, t.master_extract, "item_number_itm", "stocking_type_code_stk")
    macp = rc.plain_extract(MACP, t.macp_extract)
    sar100 = rc.plain_extract(SAR100, t.sar100_extract)
    return master, macp, sar100


def delivered_extracts(spark: SparkSession, master: str, macp: str, sar100: str) -> tuple[rc.Extract, ...]:
    """The three extracts from delimited files, whose row order takes the place of row numbers.

    A Master header is the field, a space and its code. Every row of a file has
    all its cells, so a cell without text is an empty one.
    """
    files = [read_text(spark, path, position="position").na.fill("") for path in (master, macp, sar100)]
    return (rc.coded_extract(MASTER, files[0], "item_number itm", "stocking_type_code stk", "position", " "),
            rc.plain_extract(MACP, files[1], order_col="position"),
            rc.plain_extract(SAR100, files[2], order_col="position"))


def compare_all_sources(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every (item, field) of the three extracts side by side, unfiltered.

    Writes, below ``out_dir``: ``master_shape`` (Master's row and column
    counts), ``joined_entries`` (the joined entries before codes are added)
    and ``comparison`` (the final rows), both delimited with a header row. The
    joined entries are checkpointed once and feed both outputs.
    """
    out_dir = out_dir or run_folder(spark, "compare_all_sources")
    master, macp, sar100 = extracts(spark, folder)
    rc.extract_shape(master).write.mode("errorifexists").parquet(f"{out_dir}/master_shape")
    joined = rc.compare_entries(master, macp, sar100).checkpoint()
    write_delimited(joined, f"{out_dir}/joined_entries")
    final = rc.with_codes(joined, master, MACP, SAR100).select(
        "item_number", "code", "field", MASTER, MACP, SAR100)
    write_delimited(final, f"{out_dir}/comparison")
    return final


def _disagreements(sources: tuple[rc.Extract, ...], other: str = SAR100) -> DataFrame:
    """Where Master and the ``other`` source disagree, for live Master items."""
    master, *others = sources
    return rc.differences(master, others, rc.field_codes(master), MASTER, other).select(
        "item_number", "field", "code", MASTER, MACP, SAR100)


def _report(spark: SparkSession, sources: tuple[rc.Extract, ...], skipped_dir: str | None) -> DataFrame:
    """Write the rows that each source skips as obsolete and return where Master and SAR100 disagree."""
    skipped_dir = skipped_dir or run_folder(spark, "mismatch_report_skipped")
    _skipped(sources).write.mode("errorifexists").partitionBy("source").parquet(skipped_dir)
    return _disagreements(sources)


def mismatch_report(spark: SparkSession, folder: str, skipped_dir: str | None = None) -> DataFrame:
    """Fields where Master and SAR100 disagree for live Master items, MACP alongside.

    The rows each source skips as obsolete are written to ``skipped_dir``
    (a new run folder by default), one table partitioned by source.
    """
    return _report(spark, extracts(spark, folder), skipped_dir)


def mismatch_report_from_files(spark: SparkSession, master: str, macp: str, sar100: str,
                               skipped_dir: str | None = None) -> DataFrame:
    """``mismatch_report`` straight from the delivered files (see ``delivered_extracts``)."""
    return _report(spark, delivered_extracts(spark, master, macp, sar100), skipped_dir)


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The mismatch report rows alone, without writing the skipped list."""
    return _disagreements(extracts(spark, folder))


def _repaired(ex: rc.Extract, repairs: DataFrame) -> DataFrame:
    """All rows of an extract; in the row that counts for an item its repaired cells are replaced."""
    mine = (repairs.where(F.col("source") == ex.label).groupBy("item_number")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "new"))).alias("_new")))  # at most one per field
    used = (ex.df.where(~rc.is_obsolete(F.col(ex.stock_col))).groupBy(F.col(ex.item_col).alias("item_number"))
            .agg(F.max(ex.order_col).alias("_row"))).join(mine, "item_number")
    rows = ex.df.join(used.drop("item_number"), F.col(ex.order_col) == F.col("_row"), "left")
    counting = ex.last_column_per_field()
    return rows.select(*[F.coalesce(F.try_element_at("_new", F.lit(ex.fields[c])), F.col(c)).alias(c)
                         if c in ex.fields and counting[ex.fields[c]] == c else F.col(c) for c in ex.df.columns])


def mismatch_repairs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cells of Master and SAR100 that MACP, agreeing with the other of the two, shows to be wrong.

    An empty cell never replaces a filled one. Below ``out_dir``: the repaired extracts
    (``master`` and ``sar100``, all rows and columns) and the mismatches left for review
    (``undecided``).
    """
    out_dir = out_dir or run_folder(spark, "mismatch_repairs")
    sources = extracts(spark, folder)
    rows = _disagreements(sources)
    complete = (F.col(MASTER) != ABSENT) & (F.col(SAR100) != ABSENT)
    wrong = (F.when(complete & (F.col(MACP) == F.col(MASTER)) & (F.col(MACP) != ""), SAR100)
             .when(complete & (F.col(MACP) == F.col(SAR100)) & (F.col(MACP) != ""), MASTER))
    judged, _ = stored(rows.withColumn("source", wrong), "mismatch_repairs")
    judged.where("source is null").drop("source").write.mode("errorifexists").parquet(f"{out_dir}/undecided")
    repairs = judged.where("source is not null").select(
        "item_number", "field", "source", F.when(F.col("source") == MASTER, F.col(MASTER)).otherwise(F.col(SAR100)).alias("old"),
        F.col(MACP).alias("new"))
    for ex in (sources[0], sources[2]):
        _repaired(ex, repairs).write.mode("errorifexists").parquet(f"{out_dir}/{ex.label}")
    return repairs


def mismatch_report_macp(spark: SparkSession, folder: str) -> DataFrame:
    """Fields where Master and MACP disagree for live Master items, SAR100 alongside."""
    return _disagreements(extracts(spark, folder), MACP)


def _skipped(sources: tuple[rc.Extract, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(rc.obsolete_rows, sources))


def skipped_obsolete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each extract skips as obsolete (the report's obsolete list)."""
    return _skipped(extracts(spark, folder))


def obsolete_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows with stocking type exactly 'O', and whether a live row hides them."""
    return skipped_obsolete(spark, folder).select("source", "row_no", "item_number", "hidden")


def mismatch_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Master against SAR100 disagreements counted per field."""
    rep = report_rows(spark, folder)
    return rep.groupBy("field").agg(
        F.first("code").alias("code"),
        F.count(F.lit(1)).alias("mismatches"),
        F.count(F.when(F.col(SAR100) == ABSENT, True)).alias("absent_in_sar100"),
        F.count(F.when(F.col(MASTER) == ABSENT, True)).alias("absent_in_master"),
        F.countDistinct("item_number").alias("items"))


def mismatch_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Master against SAR100 disagreements counted per configured family (null: no family)."""
    rep = report_rows(spark, folder)
    fams = item_family_pairs(Tables(spark, folder).item_families)
    joined = rep.join(fams, "item_number", "left")
    return joined.groupBy("family").agg(
        F.countDistinct("item_number").alias("items"),
        F.count(F.lit(1)).alias("mismatches"),
        F.countDistinct("field").alias("fields"))


_WS = r"^\s+|\s+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def number_form(text: F.Column) -> F.Column:
    """The digits of a decimal number without plus sign and padding, so that equal values have equal texts."""
    digits = F.regexp_replace(text, r"^[+-]?0*", "")
    digits = F.regexp_replace(F.regexp_replace(digits, r"(\.[0-9]*?)0*$", "$1"), r"\.$", "")
    return F.when(text.startswith("-") & (digits != ""), F.concat(F.lit("-"), digits)).otherwise(digits)


def mismatch_kind(left: F.Column, right: F.Column) -> F.Column:
    """Why two texts differ: absent, empty, space, case, number or value."""
    lt, rt = F.regexp_replace(left, _WS, ""), F.regexp_replace(right, _WS, "")
    both_numbers = lt.rlike(_DECIMAL) & rt.rlike(_DECIMAL)
    return (F.when((left == ABSENT) | (right == ABSENT), "absent")
            .when((left == "") | (right == ""), "empty")
            .when(lt == rt, "space")
            .when(F.lower(lt) == F.lower(rt), "case")
            .when(both_numbers & (number_form(lt) == number_form(rt)), "number")
            .otherwise("value"))


def mismatch_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Each Master against SAR100 disagreement classified by kind."""
    rep = report_rows(spark, folder)
    return rep.select("item_number", "field", mismatch_kind(F.col(MASTER), F.col(SAR100)).alias("kind"))


def _presence(ex: rc.Extract) -> DataFrame:
    return ex.df.select(F.col(ex.item_col).alias("item_number"),
                        F.lit(ex.label).alias("source"),
                        (~rc.is_obsolete(F.col(ex.stock_col))).alias("live"))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which extracts hold each item, and which hold it live."""
    exs = extracts(spark, folder)
    allrows = _presence(exs[0]).unionByName(_presence(exs[1])).unionByName(_presence(exs[2]))
    aggs = []
    for ex in exs:
        mine = F.col("source") == ex.label
        aggs.append(F.coalesce(F.max(mine), F.lit(False)).alias(f"in_{ex.label}"))
        aggs.append(F.coalesce(F.max(mine & F.col("live")), F.lit(False)).alias(f"live_{ex.label}"))
    cov = allrows.groupBy("item_number").agg(*aggs)
    sources = sum(F.col(f"in_{ex.label}").cast("int") for ex in exs)
    return cov.select("item_number", *[f"in_{ex.label}" for ex in exs],
                      *[f"live_{ex.label}" for ex in exs], sources.cast("int").alias("sources"))


def _duplicates(ex: rc.Extract) -> DataFrame:
    cols = [c for c in ex.df.columns if c != ex.order_col]
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(ex.order_col).alias("last_row_no")]
    for i, c in enumerate(cols):
        # cells differ when two non-null values differ or nulls and values mix
        aggs.append(((F.min(c) != F.max(c)) |
                     ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(f"_d{i}"))
    g = ex.df.groupBy(F.col(ex.item_col).alias("item_number")).agg(*aggs).where(F.col("rows") >= 2)
    differing = sum(F.coalesce(F.col(f"_d{i}"), F.lit(False)).cast("int") for i in range(len(cols)))
    return g.select(F.lit(ex.label).alias("source"), "item_number", "rows", "last_row_no",
                    differing.cast("int").alias("differing_columns"))


def duplicate_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Items occurring in several rows of an extract, and how many columns those rows disagree on."""
    a, b, c = (_duplicates(ex) for ex in extracts(spark, folder))
    return a.unionByName(b).unionByName(c)


def _latest_status(ex: rc.Extract) -> DataFrame:
    return ex.df.groupBy(F.col(ex.item_col).alias("item_number")).agg(
        F.max_by(F.struct(F.col(ex.stock_col).alias("s")), F.col(ex.order_col)).alias(ex.label))


def stocking_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose latest row is obsolete in one extract and not obsolete in another."""
    exs = extracts(spark, folder)
    joined = _latest_status(exs[0])
    for ex in exs[1:]:
        joined = joined.join(_latest_status(ex), "item_number", "full")
    present = [F.col(ex.label).isNotNull() for ex in exs]
    obsolete = [p & rc.is_obsolete(F.col(ex.label)["s"]) for p, ex in zip(present, exs)]
    other = [p & ~rc.is_obsolete(F.col(ex.label)["s"]) for p, ex in zip(present, exs)]
    return joined.where(rc.any_of(obsolete) & rc.any_of(other)).select(
        "item_number", *[F.col(ex.label)["s"].alias(ex.label) for ex in exs])


def _fill(ex: rc.Extract) -> DataFrame:
    cols = [c for c in ex.df.columns if c != ex.order_col]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.when(F.col(c) == "", True)).alias(f"e{i}"),
                 F.count(F.when(F.col(c).isNull(), True)).alias(f"m{i}")]
    one = ex.df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"e{i}").alias("empty"),
                                 F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
    return one.select(F.lit(ex.label).alias("source"), "rows", F.inline(per_col)).select(
        "source", "column", "rows", "empty", "missing",
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("empty") - F.col("missing")) / F.col("rows"))
         .alias("filled_share"))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, empty and missing cells and the filled share of every extract column."""
    a, b, c = (_fill(ex) for ex in extracts(spark, folder))
    return a.unionByName(b).unionByName(c)


def extract_head(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first n rows (least row_no) of each extract, as a quick trial input."""
    out = None
    for ex in extracts(spark, folder):
        head = (ex.df.select(F.lit(ex.label).alias("source"), F.col(ex.order_col).alias("row_no"),
                             F.col(ex.item_col).alias("item_number"))
                .orderBy("row_no").limit(n))
        out = head if out is None else out.unionByName(head)
    return out


def short_row_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Extract rows missing cells, quarantined so they are seen.

    Each extract is written below ``out_dir`` as ``<source>/clean`` (complete
    rows) and ``<source>/rejects`` (rows missing cells, all columns kept);
    the result lists the rejects.
    """
    out_dir = out_dir or run_folder(spark, "short_row_rejects")
    listed = None
    for ex in extracts(spark, folder):
        cols = [c for c in ex.df.columns if c != ex.order_col]
        missing = sum(F.col(c).isNull().cast("int") for c in cols)
        marked = ex.df.withColumn("_missing", missing.cast("int"))
        marked.where(F.col("_missing") == 0).drop("_missing").write.mode("errorifexists").parquet(
            f"{out_dir}/{ex.label}/clean")
        marked.where(F.col("_missing") >= 1).write.mode("errorifexists").parquet(f"{out_dir}/{ex.label}/rejects")
        part = spark.read.parquet(f"{out_dir}/{ex.label}/rejects").select(
            F.lit(ex.label).alias("source"), F.col(ex.order_col).alias("row_no"),
            F.col(ex.item_col).alias("item_number"), F.col("_missing").alias("missing"))
        listed = part if listed is None else listed.unionByName(part)
    return listed


def chunked_mismatches(spark: SparkSession, folder: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Mismatch rows with the chunk of their item: live Master items cut into runs of ``size``."""
    master, _, _ = extracts(spark, folder)
    items = rc.live_records(master).select("item_number")
    chunks = rc.chunk_items(items, size).select("item_number", "chunk")
    return report_rows(spark, folder).join(chunks, "item_number")


REPORT_COLUMNS = ("item_number", "field", "code", MASTER, MACP, SAR100)


def chunk_file_name(chunk: int, first_item: str, last_item: str) -> str:
    """``chunk_<k>_<first>_to_<last>.csv``, items made safe for a file name."""
    return f"chunk_{chunk:06d}_{safe_name(first_item)}_to_{safe_name(last_item)}.csv"


def _chunk_csv(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = pdf.sort_values(["item_number", "field"], kind="mergesort")
    chunk = int(rows["chunk"].iloc[0])
    first, last = rows["item_number"].min(), rows["item_number"].max()
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(REPORT_COLUMNS)
    writer.writerows(rows[list(REPORT_COLUMNS)].itertuples(index=False, name=None))
    name = chunk_file_name(chunk, first, last)
    publish(rows["_out"].iloc[0], name, buf.getvalue().encode("utf-8"))
    return pd.DataFrame({"chunk": [chunk], "first_item": [first], "last_item": [last],
                         "rows": [len(rows)], "file": [name]})


def write_mismatch_chunks(spark: SparkSession, folder: str, out_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Write each chunk's mismatch rows to one delimited file; one row per file written.

    A chunk holds at most ``size`` items, so its rows (items times fields)
    are bounded and one task builds its file. Chunks without mismatch rows
    write nothing.
    """
    rows = chunked_mismatches(spark, folder, size).withColumn("_out", F.lit(out_dir))
    written = rows.groupBy("chunk").applyInPandas(
        _chunk_csv, "chunk bigint, first_item string, last_item string, rows bigint, file string")
    # run the writes once, now
    return written.checkpoint()


def mismatch_chunks(spark: SparkSession, folder: str, size: int = CHUNK_SIZE,
                    out_dir: str | None = None) -> DataFrame:
    """Write the mismatch report in files of ``size`` consecutive live Master items; list the files."""
    out_dir = out_dir or run_folder(spark, "mismatch_chunks")
    return write_mismatch_chunks(spark, folder, out_dir, size).select("chunk", "first_item", "last_item", "rows")


def vote_form(c: F.Column) -> F.Column:
    """The form values are compared in when rows vote: trimmed, lower-cased, numbers without padding."""
    t = F.lower(F.regexp_replace(c, _WS, ""))
    return F.when(t.rlike(_DECIMAL), F.concat(F.lit("number "), number_form(t))).otherwise(t)


def _values(ex: rc.Extract, priority: int, newest_first: bool) -> DataFrame:
    """(item_number, live, field, value, source, priority, age) of an extract's filled cells, trimmed."""
    columns = {f: c for f, c in ex.last_column_per_field().items() if c != ex.item_col and f}
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.regexp_replace(c, _WS, "").alias("value"))
                      for f, c in columns.items()])
    age = F.col(ex.order_col) * (-1 if newest_first else 1)
    return ex.df.select(F.col(ex.item_col).alias("item_number"), (~rc.is_obsolete(F.col(ex.stock_col))).alias("live"),
                        F.lit(ex.label).alias("source"), F.lit(priority).alias("priority"), age.alias("age"),
                        F.inline(cells))


def golden_item_record(spark: SparkSession, folder: str) -> DataFrame:
    """One trusted record per item: for each field its value and the source it comes from.

    All rows of an item vote, repeats too, with their trimmed texts. The order of preference is:
    texts that aren't spoiled, values that more extracts confirm, values that are no cut-off beginning
    of another one, values of live rows, then Master before SAR100 before MACP. A text is spoiled if
    it continues another candidate, or is cut from it, and ends as few values of the field do: its last
    word is ``USUAL`` times rarer there, digits counting alike. This tells 'KTX' from 'KT', 'lev' from
    'lever' and '36.5' from '36.55', even if two extracts copied the error from each other. Among rows
    of one extract the current one counts first: Master repeats items with a stale row later in the
    file, the others with a stale row
    earlier. Texts confirm each other if they differ in case or number format alone. A field that is
    empty everywhere is null. ``obsolete`` marks items without a live row in any extract.
    """
    master, macp, sar100 = extracts(spark, folder)
    cells = (_values(master, 0, newest_first=False).unionByName(_values(sar100, 1, newest_first=True))
             .unionByName(_values(macp, 2, newest_first=True)))
    fields = sorted({f for ex in (master, macp, sar100) for f, c in ex.last_column_per_field().items()
                     if c != ex.item_col and f})
    cells = cells.withColumn("ending", F.regexp_replace(
        F.regexp_extract(F.lower("value"), r"[^ ]*\z", 0), "[0-9]", "9"))
    endings = cells.where("ending != ''").groupBy("field", "ending").agg(F.count(F.lit(1)).alias("common")).where("common > 1")
    cells = cells.join(endings, ["field", "ending"], "left")
    # an item has a few rows in each extract, so these lists stay short
    votes = cells.groupBy("item_number", "field").agg(
        F.max("live").alias("live"),
        F.collect_list(F.when(F.col("value") != "", F.struct(
            "source", "priority", "age", "live", "value", F.coalesce("common", F.lit(1)).alias("common"), vote_form(F.col("value")).alias("form")))).alias("votes"))
    v = F.col("votes")

    def rank(x):
        sources = F.size(F.array_distinct(F.transform(F.filter(v, lambda y: y["form"] == x["form"]), lambda y: y["source"])))
        cut = F.exists(v, lambda y: (y["form"] != x["form"]) & y["form"].startswith(x["form"]))
        spoiled = F.exists(v, lambda y: (y["common"] >= USUAL * x["common"]) & (
            F.lower(y["value"]).startswith(F.lower(x["value"])) | F.lower(x["value"]).startswith(F.lower(y["value"]))))
        return F.struct(spoiled.alias("spoiled"), (-sources).alias("sources"), cut.alias("cut"), (~x["live"]).alias("old"), x["priority"].alias("priority"),
                        x["age"].alias("age"), x["value"].alias("value"), x["source"].alias("source"))

    best = votes.select("item_number", "field", "live", F.array_min(F.transform(v, rank)).alias("best"))
    record = best.groupBy("item_number").agg(
        (~F.max("live")).alias("obsolete"),
        *[F.max(F.when(F.col("field") == f, F.col("best")[part])).alias(name)
          for f in fields for part, name in (("value", f), ("source", f"{f}_source"))])
    return record
