"""Reconciliation of wide item extracts.

An *extract* is a wide table of text cells, one row per item (items can
repeat), with a file-order column ``row_no``. An :class:`Extract` names its
item column, its stocking-type column and how column names map to field names.

Two comparisons exist and they differ on purpose:

* :func:`compare_all` lines up every (item, field) entry of all sources, rows
  of repeated items multiplying, obsolete rows kept, '' read as null;
* :func:`differences` keeps the last live row per item and source, takes the
  items of one source, and writes '<<DNE>>' for what a source lacks.

Its records are joined and compared while still wide (one row per item), so the
join shuffles items, not items times fields, and equal fields are never expanded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.cells import ABSENT, NO_CODE, empty_to_null, master_code, master_field
from rulefold.operators.ordinal import number_all

OBSOLETE = "O"


@dataclass(frozen=True)
class Extract:
    """One wide extract and how to read its columns."""
    label: str
    df: DataFrame
    item_col: str
    stock_col: str
    # column name -> field name; columns not listed (row_no) are not fields
    fields: dict = field(default_factory=dict)
    order_col: str = "row_no"
    # column name -> code of its field, for headers that name one
    codes: dict = field(default_factory=dict)

    @property
    def field_columns(self) -> list[tuple[str, str]]:
        return list(self.fields.items())

    def last_column_per_field(self) -> dict[str, str]:
        """field -> column; where two columns share a field the later one counts."""
        out: dict[str, str] = {}
        for column, name in self.fields.items():
            out[name] = column
        return out


def coded_extract(label: str, df: DataFrame, item_col: str, stock_col: str,
                  order_col: str = "row_no", separator: str = "_") -> Extract:
    """An extract whose headers are ``<field>_<code>`` (the Master layout)."""
    columns = [c for c in df.columns if c != order_col]
    return Extract(label, df, item_col, stock_col, {c: master_field(c, separator) for c in columns}, order_col,
                   {c: master_code(c, separator) for c in columns})


def plain_extract(label: str, df: DataFrame, item_col: str = "item_number",
                  stock_col: str = "stocking_type_code", order_col: str = "row_no") -> Extract:
    """An extract whose headers are the field names themselves."""
    fields = {c: c for c in df.columns if c != order_col}
    return Extract(label, df, item_col, stock_col, fields, order_col)


def field_codes(coded: Extract) -> dict[str, str]:
    """field -> code from a coded extract's headers; the later column wins a repeat."""
    return {coded.fields[column]: code for column, code in coded.codes.items()}


def code_of(field_col: Column, codes: dict[str, str]) -> Column:
    """Look a field's code up in a literal map built from column metadata (null if it has none)."""
    if not codes:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in sorted(codes.items()) for x in kv]), field_col)


# ---------------------------------------------------------------------------
# full comparison

def entries(ex: Extract) -> DataFrame:
    """(item_number, field, value): one entry per row and field column, '' as null."""
    cols = [(c, f) for c, f in ex.field_columns if c != ex.item_col]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), empty_to_null(F.col(c)).alias("value"))
                      for c, f in cols])
    return ex.df.select(F.col(ex.item_col).alias("item_number"), F.inline(pairs))


def compare_entries(first: Extract, second: Extract, third: Extract) -> DataFrame:
    """Full outer join of three entry sets on (item, field); repeats multiply."""
    a = entries(first).select("item_number", "field", F.col("value").alias(first.label))
    b = entries(second).select(F.col("item_number").alias("_i2"), F.col("field").alias("_f2"),
                               F.col("value").alias(second.label))
    c = entries(third).select(F.col("item_number").alias("_i3"), F.col("field").alias("_f3"),
                              F.col("value").alias(third.label))
    ab = a.join(b, (a["item_number"] == b["_i2"]) & (a["field"] == b["_f2"]), "full").select(
        F.coalesce("item_number", "_i2").alias("item_number"), F.coalesce("field", "_f2").alias("field"),
        first.label, second.label)
    abc = ab.join(c, (ab["item_number"] == c["_i3"]) & (ab["field"] == c["_f3"]), "full")
    return abc.select(F.coalesce("item_number", "_i3").alias("item_number"),
                      F.coalesce("field", "_f3").alias("field"),
                      first.label, second.label, third.label)


def with_codes(joined: DataFrame, coded: Extract, second: str, third: str) -> DataFrame:
    """Add each field's code from the coded extract's headers (null if none) to joined entries."""
    return joined.select("item_number", code_of(F.col("field"), field_codes(coded)).alias("code"),
                         "field", coded.label, second, third)


def compare_all(coded: Extract, second: Extract, third: Extract) -> DataFrame:
    """Every (item, field) of three extracts side by side with the field's code (null if none)."""
    return with_codes(compare_entries(coded, second, third), coded, second.label, third.label)


def extract_shape(ex: Extract) -> DataFrame:
    """Row and column count of an extract; the order column is no column of the extract."""
    return ex.df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(ex.label).alias("source"), "rows", F.lit(len(ex.fields)).alias("columns"))


# ---------------------------------------------------------------------------
# aligned records

def is_obsolete(c: Column) -> Column:
    """Stocking type exactly 'O'; null and other spellings are live."""
    return F.coalesce(c == OBSOLETE, F.lit(False))


def live_records(ex: Extract) -> DataFrame:
    """Per item, the live row with the greatest order value, as an array of the extract's fields' cells.

    Obsolete rows are dropped before choosing, so a later obsolete row never
    hides an earlier live one. The record lacks a field whose cell is null.
    """
    record = F.array(*[F.col(column) for column in ex.last_column_per_field().values()])
    return (ex.df.where(~is_obsolete(F.col(ex.stock_col)))
            .groupBy(F.col(ex.item_col).alias("item_number"))
            .agg(F.max_by(record, F.col(ex.order_col)).alias(ex.label)))


def differences(base: Extract, others: list[Extract], codes: dict[str, str], left: str, right: str) -> DataFrame:
    """One row per (item of ``base``, field) where the sources ``left`` and ``right`` differ as exact text.

    Each source column holds the cell of its record of the item or '<<DNE>>';
    code is the field's code or 'No Match'. Fields are compared within the
    joined wide records, and only those that differ become rows.
    """
    joined = live_records(base)
    for ex in others:
        joined = joined.join(live_records(ex), "item_number", "left")
    places = {ex.label: {name: i for i, name in enumerate(ex.last_column_per_field())} for ex in (base, *others)}

    def cell(label: str, name: str) -> Column:
        at = places[label].get(name)
        found = F.lit(ABSENT) if at is None else F.coalesce(F.get(F.col(label), F.lit(at)), F.lit(ABSENT))
        return found.alias(label)

    fields = F.array(*[
        F.when(cell(left, name) != cell(right, name),
               F.struct(F.lit(name).alias("field"), F.lit(codes.get(name, NO_CODE)).alias("code"),
                        *[cell(label, name) for label in places]))
        for name in sorted({**places[left], **places[right]})])
    return joined.select("item_number", F.inline(F.array_compact(fields)))


def obsolete_rows(ex: Extract) -> DataFrame:
    """Rows skipped as obsolete, with ``hidden`` when the item has a live row too."""
    item = F.col(ex.item_col)
    live_items = (ex.df.groupBy(item.alias("item_number"))
                  .agg(F.max((~is_obsolete(F.col(ex.stock_col))).cast("int")).alias("_live")))
    dropped = ex.df.where(is_obsolete(F.col(ex.stock_col))).select(
        F.col(ex.order_col).alias("row_no"), item.alias("item_number"))
    return dropped.join(live_items, "item_number", "left").select(
        F.lit(ex.label).alias("source"), "row_no", "item_number",
        F.coalesce(F.col("_live") == 1, F.lit(False)).alias("hidden"))


def chunk_items(items: DataFrame, size: int) -> DataFrame:
    """Number items in code point order and cut them into chunks of ``size``.

    The global ordinal is computed in range slices, never in a single task.
    """
    numbered = number_all(items.select("item_number"), ["item_number"], name="position")
    return numbered.withColumn("chunk", F.floor(F.col("position") / F.lit(size)).cast("bigint"))


def any_of(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)
