"""DuckDB statements stating what the jobs on stale workbooks return."""

from rulefold.plans.squashing_sql import SQUASH_AIR, SQUASH_CSER

_WRITTEN = """
written AS (
  SELECT DISTINCT layout, item_number, configured_family AS family, written_at
  FROM item_families JOIN finished_outputs ON output_name = configured_family || '.xlsx'
)"""

REFRESH_STALE_WORKBOOKS = f"""
WITH {_WRITTEN.strip()}, data AS (
  SELECT 'AIR' AS layout, item_number, pulled_at, 1 AS rule FROM air_rules
  UNION ALL SELECT 'AIR', item_number, pulled_at, 0 FROM air_values
  UNION ALL SELECT 'CSER', item_number, pulled_at, 1 FROM cser_rules
  UNION ALL SELECT 'CSER', item_number, pulled_at, 0 FROM cser_values
), stale AS (
  SELECT layout, family, CAST(sum(rule) AS BIGINT) AS new_rules, CAST(sum(1 - rule) AS BIGINT) AS new_values
  FROM data JOIN written USING (layout, item_number) WHERE pulled_at > written_at GROUP BY ALL
), squashed AS (
  SELECT 'AIR' AS layout, family, count(*) AS n FROM ({SQUASH_AIR}) GROUP BY family
  UNION ALL SELECT 'CSER', family, count(*) FROM ({SQUASH_CSER}) GROUP BY family
)
SELECT layout, family, new_rules, new_values, COALESCE(n, 0) AS rows FROM stale LEFT JOIN squashed USING (layout, family)
"""


def _stated(table: str) -> str:
    """Rows of ``table`` once for each state that holds them."""
    return f"""
  SELECT state, family, d.* EXCLUDE (seq), TRY_CAST(TRUNC(TRY_CAST(TRIM(seq) AS DOUBLE)) AS BIGINT) AS seq
  FROM {table} d JOIN written w ON w.item_number = d.item_number AND layout = 'AIR'
  CROSS JOIN (VALUES ('then'), ('now')) s(state) WHERE state = 'now' OR pulled_at <= written_at"""


SQUASHED_RULE_CHANGES = f"""
WITH {_WRITTEN.strip()}, r AS ({_stated("air_rules")}), v AS ({_stated("air_values")}), lines AS (
  SELECT COALESCE(r.state, v.state) AS state, COALESCE(r.family, v.family) AS family,
         COALESCE(r.item_number, v.item_number) AS item_number, COALESCE(r.rule_no, v.rule_no) AS rule_no,
         COALESCE(r.logic_type, v.logic_type) AS logic_type, r.line_no AS r_no, v.line_no AS v_no,
         [COALESCE(r.seq, v.seq)::VARCHAR, COALESCE(r.parent_segment, v.parent_segment), and_or, def_rel, select_value,
          segment_value, second_item_number, table_name, derived_calculation, ext_program_id] AS cells
  FROM r FULL JOIN v ON r.state = v.state AND r.family = v.family AND r.item_number = v.item_number
   AND r.rule_no IS NOT DISTINCT FROM v.rule_no AND r.logic_type IS NOT DISTINCT FROM v.logic_type
   AND r.seq IS NOT DISTINCT FROM v.seq AND r.parent_segment IS NOT DISTINCT FROM v.parent_segment
), inst AS (
  SELECT state, family, item_number, rule_no, logic_type,
         (logic_type, list([COALESCE(c, '') FOR c IN cells] ORDER BY r_no NULLS LAST, v_no NULLS FIRST))::VARCHAR AS body,
         row_number() OVER (PARTITION BY state, family ORDER BY item_number, rule_no, logic_type) - 1 AS ordinal
  FROM lines WHERE rule_no IS NOT NULL AND logic_type IS NOT NULL GROUP BY state, family, item_number, rule_no, logic_type
), ids AS (
  SELECT family, body, min(ordinal) FILTER (state = 'then') AS id_then, min(ordinal) FILTER (state = 'now') AS id_now
  FROM inst GROUP BY ALL
), both_states AS (
  SELECT family, item_number, rule_no, logic_type, max(body) FILTER (state = 'then') AS gone, max(body) FILTER (state = 'now') AS come
  FROM inst GROUP BY ALL
), moves AS (
  SELECT family, come AS body, 1 AS added, 0 AS removed FROM both_states WHERE come IS DISTINCT FROM gone AND come IS NOT NULL
  UNION ALL SELECT family, gone, 0, 1 FROM both_states WHERE come IS DISTINCT FROM gone AND gone IS NOT NULL
)
SELECT family, CASE WHEN id_then IS NULL THEN 'new' WHEN id_now IS NULL THEN 'gone' ELSE 'users' END AS change,
       COALESCE(id_now, id_then) AS rule_id, CAST(sum(added) AS BIGINT) AS added, CAST(sum(removed) AS BIGINT) AS removed
FROM moves JOIN ids USING (family, body) GROUP BY ALL
"""
