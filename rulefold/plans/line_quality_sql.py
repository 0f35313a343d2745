"""DuckDB statements stating what the line-quality jobs return.

They run over the same tables registered as views under their names and
check the Spark plans in ``rulefold.plans.line_quality``.
"""

# seq text as its number truncated to an integer, null when unparsable
_SEQ = "TRY_CAST(TRUNC(TRY_CAST(TRIM(seq) AS DOUBLE)) AS BIGINT)"

ITEM_NUMBER_COLLISIONS = r"""
WITH items AS (
  SELECT item_number FROM air_rules UNION SELECT item_number FROM cser_rules
  UNION SELECT item_number FROM item_families UNION SELECT item_number_itm FROM master_extract
  UNION SELECT item_number FROM macp_extract UNION SELECT item_number FROM sar100_extract
),
trimmed AS (
  SELECT item_number, regexp_replace(item_number, '^\s+|\s+$', '', 'g') AS t FROM items
  WHERE item_number IS NOT NULL
),
norm AS (
  SELECT item_number,
         CASE WHEN t <> '' AND regexp_replace(t, '^0+', '') = '' THEN '0'
              ELSE regexp_replace(t, '^0+', '') END AS normalized
  FROM trimmed
),
shared AS (SELECT normalized, count(*) AS variants FROM norm GROUP BY normalized HAVING count(*) >= 2)
SELECT n.item_number, n.normalized, s.variants FROM norm n JOIN shared s USING (normalized)
"""

SEQ_TEXT_VARIANTS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", seq, {_SEQ} AS parsed,
       COALESCE({_SEQ} >= 0 AND seq = CAST({_SEQ} AS VARCHAR), false) AS plain, count(*) AS rows
FROM {t} GROUP BY seq"""
    for t in ("air_rules", "air_values", "cser_rules", "cser_values"))

SECOND_ITEM_USAGE = """
WITH fam AS (
  SELECT DISTINCT item_number, configured_family AS family FROM item_families
  WHERE item_number IS NOT NULL AND configured_family IS NOT NULL
)
SELECT f.family, r.second_item_number, count(*) AS lines, count(DISTINCT r.item_number) AS items,
       count(DISTINCT CASE WHEN r.rule_no IS NOT NULL AND r.logic_type IS NOT NULL
                           THEN (r.item_number, r.rule_no, r.logic_type) END) AS rules
FROM air_rules r JOIN fam f ON f.item_number = r.item_number
WHERE r.second_item_number IS NOT NULL
GROUP BY f.family, r.second_item_number
"""

RULE_LINE_REJECTS = f"""
SELECT * FROM (
  SELECT 'AIR' AS layout, line_no, item_number,
         CASE WHEN item_number IS NULL THEN 'null item_number'
              WHEN rule_no IS NULL THEN 'null rule_no'
              WHEN logic_type IS NULL THEN 'null logic_type'
              WHEN {_SEQ} IS NULL THEN 'bad seq' END AS reason
  FROM air_rules
  UNION ALL
  SELECT 'CSER', line_no, item_number,
         CASE WHEN item_number IS NULL THEN 'null item_number'
              WHEN rule_no IS NULL THEN 'null rule_no'
              WHEN {_SEQ} IS NULL THEN 'bad seq' END
  FROM cser_rules
) WHERE reason IS NOT NULL
"""

VALUES_WITHOUT_RULES = f"""
SELECT 'AIR' AS layout, v.line_no, any_value(v.item_number) AS item_number, any_value(v.rule_no) AS rule_no,
       count(*) AS rows
FROM air_values v
WHERE NOT EXISTS (
  SELECT 1 FROM air_rules r
  WHERE r.item_number IS NOT DISTINCT FROM v.item_number AND r.rule_no IS NOT DISTINCT FROM v.rule_no
    AND r.logic_type IS NOT DISTINCT FROM v.logic_type
    AND {_SEQ.replace('seq', 'r.seq')} IS NOT DISTINCT FROM {_SEQ.replace('seq', 'v.seq')}
    AND r.parent_segment IS NOT DISTINCT FROM v.parent_segment)
GROUP BY v.line_no
UNION ALL
SELECT 'CSER', v.line_no, any_value(v.item_number), any_value(v.rule_no), count(*)
FROM cser_values v
WHERE NOT EXISTS (
  SELECT 1 FROM cser_rules r
  WHERE r.item_number IS NOT DISTINCT FROM v.item_number AND r.rule_no IS NOT DISTINCT FROM v.rule_no
    AND {_SEQ.replace('seq', 'r.seq')} IS NOT DISTINCT FROM {_SEQ.replace('seq', 'v.seq')}
    AND r.parent_segment IS NOT DISTINCT FROM v.parent_segment)
GROUP BY v.line_no
"""
