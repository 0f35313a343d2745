"""DuckDB statements stating what the rule use jobs return."""

from rulefold.plans.squashing_sql import AIR_INSTANCES, RULE_MEMBERSHIP_AIR, SQUASH_AIR

# Mentions of option values in the lines of squashed rules.
OPTION_WHERE_USED = AIR_INSTANCES + """
, b AS (
  SELECT family, body, min(ordinal) AS rule_id, count(DISTINCT item_number) AS items FROM fi GROUP BY family, body
), l AS (
  SELECT family, rule_id, items, unnest(body) AS line FROM b
), m AS (
  SELECT family, rule_id, items, line[6] AS value, 1 AS s, 0 AS g, 0 AS c FROM l
  UNION ALL SELECT family, rule_id, items, line[7], 0, 1, 0 FROM l
  UNION ALL SELECT family, rule_id, items, unnest(list_distinct(regexp_extract_all(line[10], '''([^'']*)''', 1))), 0, 0, 1 FROM l
)
SELECT value, family, rule_id, CAST(sum(s) AS BIGINT) AS select_lines, CAST(sum(g) AS BIGINT) AS segment_lines,
       CAST(sum(c) AS BIGINT) AS calculation_lines, any_value(items) AS items
FROM m WHERE value <> '' GROUP BY value, family, rule_id
"""

# Squashed rules all of whose users stand in Master as obsolete only.
RULES_OF_OBSOLETE_ITEMS = AIR_INSTANCES + """
, o AS (
  SELECT item_number_itm AS item_number FROM master_extract
  GROUP BY item_number_itm HAVING bool_and(stocking_type_code_stk IS NOT DISTINCT FROM 'O')
)
SELECT family, min(ordinal) AS rule_id, count(DISTINCT item_number) AS items, count(*) AS instances,
       CAST(len(body) AS BIGINT) AS lines
FROM fi GROUP BY family, body HAVING bool_and(item_number IN (SELECT item_number FROM o))
"""


def edits_statement(reviewed: str) -> str:
    """Lines of all instances of edited rules; ``reviewed`` selects the reviewed rows from ``s``, the squashed ones."""
    cells = ("seq", "and_or", "def_rel", "parent_segment", "select_value", "segment_value", "second_item_number",
             "table_name", "derived_calculation", "ext_program_id")
    changed = " OR ".join(f"r.{c} IS DISTINCT FROM s.{c}" for c in cells)
    return f"""
WITH s AS ({SQUASH_AIR}), r AS ({reviewed}), m AS ({RULE_MEMBERSHIP_AIR}),
l AS (SELECT r.*, {changed} AS edited FROM r JOIN s USING (family, rule_id, line)),
e AS (SELECT DISTINCT family, rule_id FROM l WHERE edited)
SELECT l.family, m.item_number, m.rule_no, m.logic_type, l.line, l.rule_id, {", ".join("l." + c for c in cells)}, l.edited
FROM l JOIN e USING (family, rule_id) JOIN m USING (family, rule_id)
"""
