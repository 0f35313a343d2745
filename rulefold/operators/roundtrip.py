"""Check that data read back from a delivery equals the table it came from.

Text cells compare as exact text with null read as '' (a delimited file
cannot tell them apart reliably); typed cells compare null-safely. Both
checks are one shuffle join and one aggregation, whatever the table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _same(a: Column, b: Column, text: bool) -> Column:
    if text:
        return F.coalesce(a.cast("string"), F.lit("")) == F.coalesce(b.cast("string"), F.lit(""))
    return a.eqNullSafe(b)


def cell_differences(original: DataFrame, read_back: DataFrame, key: str) -> DataFrame:
    """One row: rows_written, rows_read and differing_cells between two tables keyed by ``key``.

    ``key`` must be unique in ``original``. A column missing from the read-back
    counts all its cells as differing, and a row present on one side only
    counts all of its cells.
    """
    types = {f.name: f.dataType for f in original.schema.fields}
    cols = [c for c in original.columns if c != key]
    a = original.select(F.col(key).cast("string").alias("_k"), *[F.col(c).alias("a_" + c) for c in cols])
    b = read_back.select(F.col(key).cast("string").alias("_k2"),
                         *[(F.col(c) if c in read_back.columns else F.lit(None)).alias("b_" + c)
                           for c in cols])
    j = a.join(b, a["_k"] == b["_k2"], "full")
    both = F.col("_k").isNotNull() & F.col("_k2").isNotNull()
    present = [c for c in cols if c in read_back.columns]
    per_row = reduce(lambda x, y: x + y, [
        F.when(both & _same(F.col("a_" + c), F.col("b_" + c), isinstance(types[c], StringType)), 0)
         .otherwise(1) if c in present else F.lit(1)
        for c in cols], F.lit(0))
    return j.agg(F.count("_k").alias("rows_written"), F.count("_k2").alias("rows_read"),
                 F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("differing_cells"))


def row_differences(original: DataFrame, read_back: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value: rows_written, rows_read and differing_rows.

    differing_rows counts read-back rows with no equal row in ``original``
    (text null read as ''); repeated rows stay repeated on both sides.
    """
    types = {f.name: f.dataType for f in original.schema.fields}
    cols = original.columns

    def canon(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[(F.coalesce(F.col(c).cast("string"), F.lit(""))
                            if isinstance(types[c], StringType) else F.col(c)).alias(prefix + c)
                           for c in cols])

    a, b = canon(original, "a_"), canon(read_back, "b_")
    cond = reduce(lambda x, y: x & y, [F.col("b_" + c).eqNullSafe(F.col("a_" + c)) for c in cols])
    unmatched = (b.join(a.distinct(), cond, "left_anti")
                 .groupBy(F.col("b_" + group).alias(group)).agg(F.count(F.lit(1)).alias("differing_rows")))
    written = original.groupBy(group).agg(F.count(F.lit(1)).alias("rows_written"))
    read = read_back.groupBy(group).agg(F.count(F.lit(1)).alias("rows_read"))
    return (written.join(read, group, "full").join(unmatched, group, "left")
            .select(group, F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
                    F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                    F.coalesce("differing_rows", F.lit(0)).alias("differing_rows")))
