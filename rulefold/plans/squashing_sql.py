"""DuckDB statements stating what the squashing jobs return.

They run over the same tables registered as views under their names and serve
as independent checks of the Spark plans in ``rulefold.plans.squashing``.
"""

# seq text as its number truncated to an integer, null when unparsable
_SEQ = "TRY_CAST(TRUNC(TRY_CAST(TRIM(seq) AS DOUBLE)) AS BIGINT)"

_FAMILIES = """
fam AS (
  SELECT DISTINCT item_number, configured_family AS family FROM item_families
  WHERE item_number IS NOT NULL AND configured_family IS NOT NULL
)"""

# AIR rule instances numbered within each family: the common prefix of the AIR statements.
AIR_INSTANCES = f"""
WITH r AS (
  SELECT line_no AS rules_line_no, item_number, rule_no, logic_type, {_SEQ} AS seq, parent_segment,
         and_or, def_rel, select_value, second_item_number, table_name, derived_calculation, ext_program_id
  FROM air_rules
), v AS (
  SELECT line_no AS values_line_no, item_number, rule_no, logic_type, {_SEQ} AS seq, parent_segment,
         segment_value
  FROM air_values
), lines AS (
  SELECT COALESCE(r.item_number, v.item_number) AS item_number, COALESCE(r.rule_no, v.rule_no) AS rule_no,
         COALESCE(r.logic_type, v.logic_type) AS logic_type, COALESCE(r.seq, v.seq) AS seq,
         COALESCE(r.parent_segment, v.parent_segment) AS parent_segment,
         r.and_or, r.def_rel, r.select_value, v.segment_value, r.second_item_number, r.table_name,
         r.derived_calculation, r.ext_program_id, r.rules_line_no, v.values_line_no
  FROM r FULL OUTER JOIN v
    ON r.item_number IS NOT DISTINCT FROM v.item_number AND r.rule_no IS NOT DISTINCT FROM v.rule_no
   AND r.logic_type IS NOT DISTINCT FROM v.logic_type AND r.seq IS NOT DISTINCT FROM v.seq
   AND r.parent_segment IS NOT DISTINCT FROM v.parent_segment
), inst AS (
  SELECT item_number, rule_no, logic_type, CAST(count(*) AS INTEGER) AS lines,
         list([COALESCE(logic_type, ''), COALESCE(CAST(seq AS VARCHAR), ''), COALESCE(and_or, ''),
               COALESCE(def_rel, ''), COALESCE(parent_segment, ''), COALESCE(select_value, ''),
               COALESCE(segment_value, ''), COALESCE(second_item_number, ''), COALESCE(table_name, ''),
               COALESCE(derived_calculation, ''), COALESCE(ext_program_id, '')]
              ORDER BY rules_line_no NULLS LAST, values_line_no NULLS FIRST) AS body
  FROM lines
  WHERE item_number IS NOT NULL AND rule_no IS NOT NULL AND logic_type IS NOT NULL
  GROUP BY item_number, rule_no, logic_type
), {_FAMILIES.strip()}, fi AS (
  SELECT f.family, i.item_number, i.rule_no, i.logic_type, i.lines, i.body,
         row_number() OVER (PARTITION BY f.family ORDER BY i.item_number, i.rule_no, i.logic_type) - 1
           AS ordinal
  FROM inst i JOIN fam f ON f.item_number = i.item_number
)"""

# AIR instances from the rules alone, as when a family's Values sheet is empty.
AIR_INSTANCES_NO_VALUES = f"""
WITH lines AS (
  SELECT line_no AS rules_line_no, CAST(NULL AS BIGINT) AS values_line_no, item_number, rule_no,
         logic_type, {_SEQ} AS seq, parent_segment, and_or, def_rel, select_value,
         CAST(NULL AS VARCHAR) AS segment_value, second_item_number, table_name, derived_calculation,
         ext_program_id
  FROM air_rules
), inst AS (
  SELECT item_number, rule_no, logic_type, CAST(count(*) AS INTEGER) AS lines,
         list([COALESCE(logic_type, ''), COALESCE(CAST(seq AS VARCHAR), ''), COALESCE(and_or, ''),
               COALESCE(def_rel, ''), COALESCE(parent_segment, ''), COALESCE(select_value, ''),
               COALESCE(segment_value, ''), COALESCE(second_item_number, ''), COALESCE(table_name, ''),
               COALESCE(derived_calculation, ''), COALESCE(ext_program_id, '')]
              ORDER BY rules_line_no) AS body
  FROM lines
  WHERE item_number IS NOT NULL AND rule_no IS NOT NULL AND logic_type IS NOT NULL
  GROUP BY item_number, rule_no, logic_type
), {_FAMILIES.strip()}, fi AS (
  SELECT f.family, i.item_number, i.rule_no, i.logic_type, i.lines, i.body,
         row_number() OVER (PARTITION BY f.family ORDER BY i.item_number, i.rule_no, i.logic_type) - 1
           AS ordinal
  FROM inst i JOIN fam f ON f.item_number = i.item_number
)"""

# CSER rule instances numbered within each family.
CSER_INSTANCES = f"""
WITH r AS (
  SELECT line_no AS rules_line_no, item_number, rule_no, {_SEQ} AS seq, parent_segment,
         and_or, def_rel, select_value
  FROM cser_rules
), v AS (
  SELECT line_no AS values_line_no, item_number, rule_no, {_SEQ} AS seq, parent_segment, segment_value
  FROM cser_values
), lines AS (
  SELECT COALESCE(r.item_number, v.item_number) AS item_number, COALESCE(r.rule_no, v.rule_no) AS rule_no,
         COALESCE(r.seq, v.seq) AS seq, COALESCE(r.parent_segment, v.parent_segment) AS parent_segment,
         r.and_or, r.def_rel, r.select_value, v.segment_value, r.rules_line_no, v.values_line_no
  FROM r FULL OUTER JOIN v
    ON r.item_number IS NOT DISTINCT FROM v.item_number AND r.rule_no IS NOT DISTINCT FROM v.rule_no
   AND r.seq IS NOT DISTINCT FROM v.seq AND r.parent_segment IS NOT DISTINCT FROM v.parent_segment
), inst AS (
  SELECT item_number, rule_no, CAST(count(*) AS INTEGER) AS lines,
         list([COALESCE(CAST(seq AS VARCHAR), ''), COALESCE(and_or, ''), COALESCE(parent_segment, ''),
               COALESCE(def_rel, ''), COALESCE(select_value, ''), COALESCE(segment_value, '')]
              ORDER BY rules_line_no NULLS LAST, values_line_no NULLS FIRST) AS body
  FROM lines
  WHERE item_number IS NOT NULL AND rule_no IS NOT NULL
  GROUP BY item_number, rule_no
), {_FAMILIES.strip()}, fi AS (
  SELECT f.family, i.item_number, i.rule_no, i.lines, i.body,
         row_number() OVER (PARTITION BY f.family ORDER BY i.item_number, i.rule_no) - 1 AS ordinal
  FROM inst i JOIN fam f ON f.item_number = i.item_number
)"""

# CSER instances from the rules alone, as when a family's Values sheet is empty.
CSER_INSTANCES_NO_VALUES = f"""
WITH lines AS (
  SELECT line_no AS rules_line_no, item_number, rule_no, {_SEQ} AS seq, parent_segment, and_or, def_rel,
         select_value, CAST(NULL AS VARCHAR) AS segment_value
  FROM cser_rules
), inst AS (
  SELECT item_number, rule_no, CAST(count(*) AS INTEGER) AS lines,
         list([COALESCE(CAST(seq AS VARCHAR), ''), COALESCE(and_or, ''), COALESCE(parent_segment, ''),
               COALESCE(def_rel, ''), COALESCE(select_value, ''), COALESCE(segment_value, '')]
              ORDER BY rules_line_no) AS body
  FROM lines
  WHERE item_number IS NOT NULL AND rule_no IS NOT NULL
  GROUP BY item_number, rule_no
), {_FAMILIES.strip()}, fi AS (
  SELECT f.family, i.item_number, i.rule_no, i.lines, i.body,
         row_number() OVER (PARTITION BY f.family ORDER BY i.item_number, i.rule_no) - 1 AS ordinal
  FROM inst i JOIN fam f ON f.item_number = i.item_number
)"""

_BODIES = """
, b AS (
  SELECT family, body, min(ordinal) AS rule_id, arg_min(item_number, ordinal) AS first_part,
         string_agg(CAST(rule_no AS VARCHAR), ',' ORDER BY ordinal) AS rule_numbers,
         array_to_string(list_sort(list_distinct(list(item_number))), ',') AS part_numbers,
         count(*) AS number_of_appearances, any_value(lines) AS lines
  FROM fi GROUP BY family, body
), x AS (
  SELECT family, rule_id, first_part, rule_numbers, part_numbers, number_of_appearances,
         unnest(body) AS cells, generate_subscripts(body, 1) AS line
  FROM b
)"""

_AIR_LINES_SELECT = """
SELECT family, rule_id, CAST(line AS INTEGER) AS line, cells[1] AS logic_type,
       TRY_CAST(cells[2] AS BIGINT) AS seq, cells[3] AS and_or, cells[4] AS def_rel,
       cells[5] AS parent_segment, cells[6] AS select_value, cells[7] AS segment_value,
       cells[8] AS second_item_number, cells[9] AS table_name, cells[10] AS derived_calculation,
       cells[11] AS ext_program_id, first_part, rule_numbers, part_numbers, number_of_appearances
FROM x"""

# Distinct AIR bodies per family, one row per line.
SQUASH_AIR = AIR_INSTANCES + _BODIES + _AIR_LINES_SELECT

# The same with an empty Values table.
SQUASH_AIR_NO_VALUES = AIR_INSTANCES_NO_VALUES + _BODIES + _AIR_LINES_SELECT

_CSER_LINES_SELECT = """
SELECT family, rule_id, CAST(line AS INTEGER) AS line, TRY_CAST(cells[1] AS BIGINT) AS seq,
       cells[2] AS and_or, cells[3] AS parent_segment, cells[4] AS def_rel, cells[5] AS select_value,
       cells[6] AS segment_value, first_part, rule_numbers, part_numbers, number_of_appearances
FROM x"""

# Distinct CSER bodies per family, one row per line.
SQUASH_CSER = CSER_INSTANCES + _BODIES + _CSER_LINES_SELECT

# The same with an empty Values table.
SQUASH_CSER_NO_VALUES = CSER_INSTANCES_NO_VALUES + _BODIES + _CSER_LINES_SELECT

# Each AIR instance with its ordinal and body.
RULE_INSTANCES_AIR = AIR_INSTANCES + """
SELECT family, item_number, rule_no, logic_type, ordinal, lines, body FROM fi"""

_MEMBERSHIP = """
, b AS (
  SELECT family, body, min(ordinal) AS rule_id, count(*) AS number_of_appearances,
         any_value(lines) AS lines, arg_min(item_number, ordinal) AS first_part
  FROM fi GROUP BY family, body
), m AS (
  SELECT fi.family, fi.item_number, fi.rule_no, fi.logic_type, b.rule_id, b.number_of_appearances
  FROM fi JOIN b ON fi.family = b.family AND fi.body = b.body
)"""

_MEMBERSHIP_CSER = """
, b AS (
  SELECT family, body, min(ordinal) AS rule_id, count(*) AS number_of_appearances,
         any_value(lines) AS lines, arg_min(item_number, ordinal) AS first_part
  FROM fi GROUP BY family, body
), m AS (
  SELECT fi.family, fi.item_number, fi.rule_no, b.rule_id, b.number_of_appearances
  FROM fi JOIN b ON fi.family = b.family AND fi.body = b.body
)"""

# Every CSER instance mapped to its body's rule_id.
RULE_MEMBERSHIP_CSER = CSER_INSTANCES + _MEMBERSHIP_CSER + """
SELECT * FROM m"""

# Every AIR instance mapped to its body's rule_id.
RULE_MEMBERSHIP_AIR = AIR_INSTANCES + _MEMBERSHIP + """
SELECT * FROM m"""

# AIR bodies ranked by use within their family.
RULE_FREQUENCY_RANK_AIR = AIR_INSTANCES + _MEMBERSHIP + """
SELECT family, rule_id, lines, number_of_appearances,
       row_number() OVER (PARTITION BY family ORDER BY number_of_appearances DESC, rule_id) - 1
         AS frequency_rank
FROM b"""

_STATS = """
, f AS (
  SELECT family, CAST(sum(lines) AS BIGINT) AS lines, count(*) AS instances,
         count(DISTINCT item_number) AS items
  FROM fi GROUP BY family
), g AS (
  SELECT family, count(*) AS bodies, count(*) FILTER (WHERE number_of_appearances >= 2) AS reused_bodies
  FROM b GROUP BY family
)
SELECT f.family, lines, instances, items, bodies, reused_bodies,
       CAST(instances AS DOUBLE) / bodies AS reuse_ratio
FROM f JOIN g USING (family)"""

# How far AIR rules collapse per family.
FAMILY_RULE_STATS = AIR_INSTANCES + _MEMBERSHIP + _STATS

# How far CSER rules collapse per family.
FAMILY_RULE_STATS_CSER = CSER_INSTANCES + _MEMBERSHIP_CSER + _STATS

# The ten most used AIR bodies per family.
TOP_RULES_PER_FAMILY = AIR_INSTANCES + _MEMBERSHIP + """
, t AS (
  SELECT family, CAST(row_number() OVER (PARTITION BY family
           ORDER BY number_of_appearances DESC, rule_id) AS INTEGER) AS rank,
         rule_id, number_of_appearances, lines, first_part
  FROM b
)
SELECT * FROM t WHERE rank <= 10"""

# AIR bodies whose logic type reaches neither workbook sheet.
UNROUTED_RULES = AIR_INSTANCES + """
, u AS (SELECT *, logic_type NOT IN ('P', 'C') AS unrouted FROM fi),
bb AS (SELECT family, body, count(*) AS n, bool_or(unrouted) AS unrouted FROM u GROUP BY family, body)
SELECT family, count(*) AS bodies, count(*) FILTER (WHERE unrouted) AS unrouted_bodies,
       CAST(COALESCE(sum(n) FILTER (WHERE unrouted), 0) AS BIGINT) AS unrouted_instances,
       (SELECT count(DISTINCT item_number) FROM u WHERE u.family = bb.family AND u.unrouted)
         AS unrouted_items
FROM bb GROUP BY family"""

# Per family and item: instances, bodies and bodies used by no other item.
ITEM_RULE_PROFILE = AIR_INSTANCES + _MEMBERSHIP + """
, users AS (SELECT family, rule_id, count(DISTINCT item_number) AS users FROM m GROUP BY family, rule_id)
SELECT m.family, m.item_number, count(*) AS instances, count(DISTINCT m.rule_id) AS bodies,
       count(DISTINCT m.rule_id) FILTER (WHERE users.users = 1) AS own_bodies
FROM m JOIN users ON m.family = users.family AND m.rule_id = users.rule_id
GROUP BY m.family, m.item_number"""

# Items of a family with exactly the same set of bodies.
IDENTICAL_RULE_SETS = AIR_INSTANCES + _MEMBERSHIP + """
, s AS (SELECT family, item_number, list_sort(list_distinct(list(rule_id))) AS rule_set
        FROM m GROUP BY family, item_number),
g AS (SELECT family, rule_set, min(item_number) AS group_item, count(*) AS group_size
      FROM s GROUP BY family, rule_set HAVING count(*) >= 2)
SELECT s.family, s.item_number, g.group_item, g.group_size
FROM s JOIN g ON s.family = g.family AND s.rule_set = g.rule_set"""

# AIR bodies present in two or more families.
SHARED_RULES_ACROSS_FAMILIES = AIR_INSTANCES + _MEMBERSHIP + """
, s AS (SELECT body, count(*) AS families, CAST(sum(number_of_appearances) AS BIGINT) AS total_appearances
        FROM b GROUP BY body HAVING count(*) >= 2)
SELECT b.family, b.rule_id, s.families, s.total_appearances FROM b JOIN s ON b.body = s.body"""

# AIR bodies that are reorderings of another body of the family.
ORDER_VARIANT_RULES = AIR_INSTANCES + _MEMBERSHIP + """
, c AS (SELECT family, rule_id, list_sort(body) AS ms FROM b),
g AS (SELECT family, ms, min(rule_id) AS "group", count(*) AS variants FROM c GROUP BY family, ms
      HAVING count(*) >= 2)
SELECT c.family, c.rule_id, g."group", g.variants FROM c JOIN g ON c.family = g.family AND c.ms = g.ms"""
