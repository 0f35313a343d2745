"""DuckDB statements stating what the family jobs return.

They run over the same tables registered as views under their names and
check the Spark plans in ``rulefold.plans.families``.
"""

# (item, family) pairs of the listed families, exact text, repeats removed
_LISTED_PAIRS = """
listed AS (SELECT DISTINCT configured_family AS family FROM family_batches),
pairs AS (
  SELECT DISTINCT f.item_number, f.configured_family AS family
  FROM item_families f JOIN listed l ON l.family = f.configured_family
  WHERE f.item_number IS NOT NULL
)"""


def _split(rules: str, values: str) -> str:
    return f"""
WITH {_LISTED_PAIRS.strip()}
SELECT p.family, 'Rules' AS sheet, r.line_no, count(*) AS rows
FROM {rules} r JOIN pairs p ON p.item_number = r.item_number
GROUP BY p.family, r.line_no
UNION ALL
SELECT p.family, 'Values' AS sheet, v.line_no, count(*) AS rows
FROM {values} v JOIN pairs p ON p.item_number = v.item_number
GROUP BY p.family, v.line_no
"""


FAMILY_SPLIT_AIR = _split("air_rules", "air_values")
FAMILY_SPLIT_CSER = _split("cser_rules", "cser_values")

FAMILY_SPLIT_MANIFEST = f"""
WITH {_LISTED_PAIRS.strip()},
grid AS (
  SELECT l.family, g.layout, g.sheet
  FROM listed l, (VALUES ('AIR', 'Rules'), ('AIR', 'Values'), ('CSER', 'Rules'), ('CSER', 'Values'))
       AS g(layout, sheet)
),
allrows AS (
  SELECT 'AIR' AS layout, 'Rules' AS sheet, item_number FROM air_rules
  UNION ALL SELECT 'AIR', 'Values', item_number FROM air_values
  UNION ALL SELECT 'CSER', 'Rules', item_number FROM cser_rules
  UNION ALL SELECT 'CSER', 'Values', item_number FROM cser_values
),
received AS (
  SELECT p.family, a.layout, a.sheet, count(*) AS rows
  FROM allrows a JOIN pairs p ON p.item_number = a.item_number
  GROUP BY ALL
),
items AS (SELECT family, count(*) AS items FROM pairs GROUP BY family)
SELECT g.family, g.layout, g.sheet, COALESCE(r.rows, 0) AS rows, COALESCE(i.items, 0) AS items
FROM grid g
LEFT JOIN received r ON r.family = g.family AND r.layout = g.layout AND r.sheet = g.sheet
LEFT JOIN items i ON i.family = g.family
"""

FAMILY_BATCH_PROGRESS = """
WITH listed AS (SELECT DISTINCT batch_no, configured_family AS family FROM family_batches),
layouts AS (SELECT * FROM (VALUES ('AIR'), ('CSER')) AS t(layout)),
done AS (SELECT DISTINCT layout, output_name FROM finished_outputs)
SELECT l.batch_no, y.layout, count(*) AS families,
       count(d.output_name) AS finished,
       count(*) - count(d.output_name) AS pending
FROM listed l CROSS JOIN layouts y
LEFT JOIN done d ON d.layout = y.layout AND d.output_name = l.family || '.xlsx'
GROUP BY l.batch_no, y.layout
"""

UNLISTED_FAMILIES = """
WITH fam AS (
  SELECT DISTINCT item_number, configured_family AS family FROM item_families
  WHERE item_number IS NOT NULL AND configured_family IS NOT NULL
    AND configured_family NOT IN (SELECT configured_family FROM family_batches)
),
air AS (SELECT item_number, count(*) AS n FROM air_rules GROUP BY item_number),
cser AS (SELECT item_number, count(*) AS n FROM cser_rules GROUP BY item_number)
SELECT f.family, count(*) AS items,
       COALESCE(sum(a.n), 0)::BIGINT AS air_lines, COALESCE(sum(c.n), 0)::BIGINT AS cser_lines
FROM fam f
LEFT JOIN air a ON a.item_number = f.item_number
LEFT JOIN cser c ON c.item_number = f.item_number
GROUP BY f.family
"""

ITEMS_WITHOUT_FAMILY = """
SELECT 'AIR' AS layout, item_number, count(*) AS lines FROM air_rules
WHERE item_number IS NOT NULL AND item_number NOT IN (SELECT item_number FROM item_families)
GROUP BY item_number
UNION ALL
SELECT 'CSER' AS layout, item_number, count(*) AS lines FROM cser_rules
WHERE item_number IS NOT NULL AND item_number NOT IN (SELECT item_number FROM item_families)
GROUP BY item_number
"""

ITEMS_IN_MANY_FAMILIES = """
WITH pairs AS (
  SELECT DISTINCT item_number, configured_family AS family FROM item_families
  WHERE configured_family IS NOT NULL
)
SELECT item_number, count(*) AS families, list(family ORDER BY family) AS family_list
FROM pairs GROUP BY item_number HAVING count(*) >= 2
"""

FAMILY_NAME_CONFLICTS = r"""
WITH names AS (
  SELECT configured_family AS name FROM item_families WHERE configured_family IS NOT NULL
  UNION SELECT configured_family FROM family_batches WHERE configured_family IS NOT NULL
),
norm AS (SELECT name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normalized FROM names),
shared AS (SELECT normalized, count(*) AS variants FROM norm GROUP BY normalized HAVING count(*) >= 2)
SELECT n.name, n.normalized, s.variants,
       (SELECT count(DISTINCT item_number) FROM item_families f WHERE f.configured_family = n.name) AS items,
       EXISTS (SELECT 1 FROM family_batches b WHERE b.configured_family = n.name) AS listed
FROM norm n JOIN shared s ON s.normalized = n.normalized
"""

# Items of listed families without rule lines, in lists of 250.
PULL_BATCHES = """
WITH items AS (
  SELECT DISTINCT item_number FROM item_families
  WHERE configured_family IN (SELECT configured_family FROM family_batches)
    AND item_number NOT IN (SELECT item_number FROM air_rules WHERE item_number IS NOT NULL)
    AND item_number NOT IN (SELECT item_number FROM cser_rules WHERE item_number IS NOT NULL)
), n AS (SELECT item_number, (row_number() OVER (ORDER BY item_number) - 1) // 250 + 1 AS pull_no FROM items)
SELECT pull_no, count(*) AS items, string_agg(item_number, ';' ORDER BY item_number) AS item_list FROM n GROUP BY pull_no
"""
