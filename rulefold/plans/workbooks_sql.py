"""DuckDB statements stating what the workbook jobs return."""

from rulefold.plans.squashing_sql import SQUASH_AIR, SQUASH_CSER

SQUASH_AIR_WORKBOOKS = f"""
WITH s AS ({SQUASH_AIR}),
fams AS (SELECT DISTINCT family FROM s),
sheets AS (SELECT * FROM (VALUES ('P Rules', 'P'), ('C Rules', 'C')) AS t(sheet, logic_type))
SELECT f.family, h.sheet, f.family || '.xlsx' AS file,
       (SELECT count(*) FROM s WHERE s.family = f.family AND s.logic_type = h.logic_type) AS rows
FROM fams f CROSS JOIN sheets h
"""

SQUASH_CSER_WORKBOOKS = f"""
WITH s AS ({SQUASH_CSER})
SELECT family, 'CSER Rules' AS sheet, family || '.xlsx' AS file, count(*) AS rows FROM s GROUP BY family
"""


def _incremental(squash: str, layout: str) -> str:
    return f"""
WITH s AS ({squash}),
pending AS (
  SELECT DISTINCT configured_family AS family FROM family_batches
  WHERE configured_family || '.xlsx' NOT IN
        (SELECT output_name FROM finished_outputs WHERE layout = '{layout}')
)
SELECT p.family, p.family || '.xlsx' AS file,
       (SELECT count(*) FROM s WHERE s.family = p.family) AS rows
FROM pending p
"""


SQUASH_AIR_INCREMENTAL = _incremental(SQUASH_AIR, "AIR")
SQUASH_CSER_INCREMENTAL = _incremental(SQUASH_CSER, "CSER")


def _master(table: str, content: str) -> str:
    return f"SELECT min(line_no) AS line_no, count(*) AS copies, item_number FROM {table} GROUP BY {content}"


# Lines of the listed families after all pulls are merged, one row per line and family.
MASTER_FAMILY_WORKBOOKS = f"""
WITH rules AS ({_master("air_rules", """branch_plant, item_number, rule_no, logic_type, seq, and_or, def_rel,
  parent_segment, select_value, second_item_number, table_name, derived_calculation, ext_program_id, description""")}),
vals AS ({_master("air_values", "item_number, rule_no, logic_type, seq, parent_segment, segment_value")}),
pairs AS (
  SELECT DISTINCT item_number, configured_family AS family FROM item_families
  WHERE configured_family IN (SELECT configured_family FROM family_batches)
)
SELECT family, 'Rules' AS sheet, line_no, copies FROM rules JOIN pairs USING (item_number)
UNION ALL
SELECT family, 'Values', line_no, copies FROM vals JOIN pairs USING (item_number)
"""
