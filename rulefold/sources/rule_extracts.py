"""Rule and value extracts delivered as delimited text.

The rules extract arrives under the source system's headers ('Rule #',
'Def. Rel.', ...); the values extract arrives split over several shard files,
each with its own header row. Only the numeric keys and the pull time are
typed; every other column, seq included, stays text exactly as delivered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rulefold.layouts import AIR, RuleLayout
from rulefold.sources.delimited import read_pinned

# Columns of the AIR rules table in file order.
AIR_RULE_COLUMNS = ("line_no", "branch_plant", "item_number", "rule_no", "logic_type", "seq", "and_or",
                    "def_rel", "parent_segment", "select_value", "second_item_number", "table_name",
                    "derived_calculation", "ext_program_id", "description", "date_updated", "pulled_at")
# Columns of the AIR values table in file order.
AIR_VALUE_COLUMNS = ("line_no", "shard", "item_number", "rule_no", "logic_type", "seq", "parent_segment",
                     "segment_value", "date_updated", "pulled_at")

RULE_TYPES = {"line_no": "bigint", "rule_no": "bigint", "pulled_at": "timestamp_ntz"}
VALUE_TYPES = {"line_no": "bigint", "rule_no": "bigint", "shard": "int", "pulled_at": "timestamp_ntz"}


def source_headers(columns: Iterable[str], layout: RuleLayout = AIR) -> dict[str, str]:
    """column name -> source header; columns without a source header keep their name."""
    return {c: layout.header_of(c) for c in columns}


def read_rules_extract(spark: SparkSession, paths: Iterable[str], layout: RuleLayout = AIR,
                       columns: Iterable[str] = AIR_RULE_COLUMNS) -> DataFrame:
    """Read a rules extract delivered under source headers into the rule-line schema."""
    names = {h: c for c, h in source_headers(columns, layout).items()}
    return read_pinned(spark, list(paths), names, RULE_TYPES)


def read_values_shards(spark: SparkSession, paths: Iterable[str],
                       columns: Iterable[str] = AIR_VALUE_COLUMNS) -> DataFrame:
    """Read the shard files of a values extract as one table, each file by its own header."""
    return read_pinned(spark, list(paths), {c: c for c in columns}, VALUE_TYPES)
