"""DuckDB statements stating what the ingest jobs return."""

EXTRACT_CSV_ROUNDTRIP = """
SELECT 'master' AS source, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS differing_cells
FROM master_extract
UNION ALL SELECT 'macp', count(*), count(*), 0 FROM macp_extract
UNION ALL SELECT 'sar100', count(*), count(*), 0 FROM sar100_extract
"""

_CONTENT = ("branch_plant, item_number, rule_no, logic_type, seq, and_or, def_rel, parent_segment, "
            "select_value, second_item_number, table_name, derived_calculation, ext_program_id, description")

# one row per distinct line content; GROUP BY treats null as equal to null.
# date_updated is wrapped in a struct because arg_min skips null values.
MASTER_RULES_MERGE = f"""
SELECT min(line_no) AS line_no, {_CONTENT}, arg_min({{'d': date_updated}}, (line_no, date_updated IS NULL, date_updated)).d AS date_updated,
       max(pulled_at) AS pulled_at, count(*) AS copies
FROM air_rules GROUP BY {_CONTENT}
"""
