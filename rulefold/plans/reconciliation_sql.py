"""DuckDB statements stating what the reconciliation jobs return.

Written for the extract layouts as delivered: Master headers are
``<field>_<code>``, MACP and SAR100 headers are field names.
"""

# Master columns in file order (row_no excluded) and the field each names.
MASTER_COLUMNS = [
    "item_number_itm", "stocking_type_code_stk", "description_dsc", "description_2_ds2",
    "unit_of_measure_uom", "item_weight_wgt", "commodity_class_ccl", "planner_number_pln",
    "lead_time_days_ltd", "finish_code_fin", "hand_hnd", "last_cost_lcs", "configurable_cfg",
    "category_code_1_sr1", "category_code_1_sr9", "glclass",
]
MACP_COLUMNS = [
    "item_number", "stocking_type_code", "description", "unit_of_measure", "buyer_number",
    "planner_number", "lead_time_days", "finish_code", "hand", "last_cost",
]
SAR100_COLUMNS = [
    "item_number", "stocking_type_code", "description", "description_2", "unit_of_measure",
    "item_weight", "finish_code", "hand", "last_cost", "configurable", "catalog_page",
]


def _field(column: str) -> str:
    return column.rsplit("_", 1)[0] if "_" in column else ""


def _code(column: str) -> str:
    return column.rsplit("_", 1)[-1]


def _entries(columns, field_of, skip=(), alias="t"):
    items = [f"{{'field': '{field_of(c)}', 'value': {alias}.{c}}}" for c in columns if c not in skip]
    return "[" + ", ".join(items) + "]"


# Field codes from Master headers; the later of two columns naming one field wins.
_CODES_BY_FIELD: dict = {}
for _c in MASTER_COLUMNS:
    _CODES_BY_FIELD[_field(_c)] = _code(_c)
CODES = "codes AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{f}', '{c}')" for f, c in _CODES_BY_FIELD.items()) + ") v(field, code))"

# The full three-way comparison: every entry, '' as null, repeats multiplying.
COMPARE_ALL_SOURCES = f"""
WITH m AS (
  SELECT item_number_itm AS item_number, e.field, NULLIF(e.value, '') AS value
  FROM (SELECT t.item_number_itm, unnest({_entries(MASTER_COLUMNS, _field, ('item_number_itm',))}) AS e
        FROM master_extract t)
), c AS (
  SELECT item_number, e.field, NULLIF(e.value, '') AS value
  FROM (SELECT t.item_number, unnest({_entries(MACP_COLUMNS, str, ('item_number',))}) AS e FROM macp_extract t)
), s AS (
  SELECT item_number, e.field, NULLIF(e.value, '') AS value
  FROM (SELECT t.item_number, unnest({_entries(SAR100_COLUMNS, str, ('item_number',))}) AS e
        FROM sar100_extract t)
), mc AS (
  SELECT COALESCE(m.item_number, c.item_number) AS item_number, COALESCE(m.field, c.field) AS field,
         m.value AS master, c.value AS macp
  FROM m FULL OUTER JOIN c ON m.item_number = c.item_number AND m.field = c.field
), mcs AS (
  SELECT COALESCE(mc.item_number, s.item_number) AS item_number, COALESCE(mc.field, s.field) AS field,
         mc.master, mc.macp, s.value AS sar100
  FROM mc FULL OUTER JOIN s ON mc.item_number = s.item_number AND mc.field = s.field
), {CODES}
SELECT mcs.item_number, codes.code, mcs.field, master, macp, sar100
FROM mcs LEFT JOIN codes ON codes.field = mcs.field"""

_MASTER_LAST = [c for c in MASTER_COLUMNS if c != "category_code_1_sr1"]

# Live records (obsolete rows dropped, last row per item) aligned for Master's items.
ALIGNED = f"""
WITH m AS (
  SELECT * FROM master_extract WHERE stocking_type_code_stk IS DISTINCT FROM 'O'
  QUALIFY row_number() OVER (PARTITION BY item_number_itm ORDER BY row_no DESC) = 1
), c AS (
  SELECT * FROM macp_extract WHERE stocking_type_code IS DISTINCT FROM 'O'
  QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY row_no DESC) = 1
), s AS (
  SELECT * FROM sar100_extract WHERE stocking_type_code IS DISTINCT FROM 'O'
  QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY row_no DESC) = 1
), mu AS (
  SELECT k, e.field, e.value FROM (SELECT t.item_number_itm AS k, unnest({_entries(_MASTER_LAST, _field)}) AS e
                                   FROM m t) WHERE e.value IS NOT NULL
), cu AS (
  SELECT k, e.field, e.value FROM (SELECT t.item_number AS k, unnest({_entries(MACP_COLUMNS, str)}) AS e
                                   FROM c t) WHERE e.value IS NOT NULL
), su AS (
  SELECT k, e.field, e.value FROM (SELECT t.item_number AS k, unnest({_entries(SAR100_COLUMNS, str)}) AS e
                                   FROM s t) WHERE e.value IS NOT NULL
), f AS (
  SELECT k, field FROM mu
  UNION SELECT k, field FROM cu WHERE k IN (SELECT item_number_itm FROM m)
  UNION SELECT k, field FROM su WHERE k IN (SELECT item_number_itm FROM m)
), {CODES}, a AS (
  SELECT f.k AS item_number, f.field, COALESCE(codes.code, 'No Match') AS code,
         COALESCE(mu.value, '<<DNE>>') AS master, COALESCE(cu.value, '<<DNE>>') AS macp,
         COALESCE(su.value, '<<DNE>>') AS sar100
  FROM f LEFT JOIN codes ON codes.field = f.field
  LEFT JOIN mu ON mu.k = f.k AND mu.field = f.field
  LEFT JOIN cu ON cu.k = f.k AND cu.field = f.field
  LEFT JOIN su ON su.k = f.k AND su.field = f.field
)"""

# Master against SAR100 disagreements for live Master items.
MISMATCH_REPORT = ALIGNED + """
SELECT item_number, field, code, master, macp, sar100 FROM a WHERE master <> sar100"""

# Master against MACP disagreements for live Master items.
MISMATCH_REPORT_MACP = ALIGNED + """
SELECT item_number, field, code, master, macp, sar100 FROM a WHERE master <> macp"""

# Disagreements counted per field.
MISMATCH_BY_FIELD = ALIGNED + """
, r AS (SELECT * FROM a WHERE master <> sar100)
SELECT field, any_value(code) AS code, count(*) AS mismatches,
       count(*) FILTER (WHERE sar100 = '<<DNE>>') AS absent_in_sar100,
       count(*) FILTER (WHERE master = '<<DNE>>') AS absent_in_master,
       count(DISTINCT item_number) AS items
FROM r GROUP BY field"""

# Disagreements counted per configured family.
MISMATCH_BY_FAMILY = ALIGNED + """
, r AS (SELECT * FROM a WHERE master <> sar100),
fam AS (SELECT DISTINCT item_number, configured_family AS family FROM item_families
        WHERE configured_family IS NOT NULL)
SELECT fam.family, count(DISTINCT r.item_number) AS items, count(*) AS mismatches,
       count(DISTINCT r.field) AS fields
FROM r LEFT JOIN fam ON fam.item_number = r.item_number
GROUP BY fam.family"""

# Why each disagreement happens.
MISMATCH_KINDS = ALIGNED + r"""
, r AS (SELECT *, regexp_replace(master, '^\s+|\s+$', '', 'g') AS lt,
               regexp_replace(sar100, '^\s+|\s+$', '', 'g') AS rt
        FROM a WHERE master <> sar100)
-- digits without sign, leading zeros and zeros at the end of the fraction
, d AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(lt, '^[+-]?0*', ''), '(\.[0-9]*?)0*$', '\1'), '\.$', '') AS ld,
               regexp_replace(regexp_replace(regexp_replace(rt, '^[+-]?0*', ''), '(\.[0-9]*?)0*$', '\1'), '\.$', '') AS rd
        FROM r)
SELECT item_number, field,
       CASE WHEN master = '<<DNE>>' OR sar100 = '<<DNE>>' THEN 'absent'
            WHEN master = '' OR sar100 = '' THEN 'empty'
            WHEN lt = rt THEN 'space'
            WHEN lower(lt) = lower(rt) THEN 'case'
            WHEN regexp_full_match(lt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND regexp_full_match(rt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND ld = rd AND (ld = '' OR (lt LIKE '-%') = (rt LIKE '-%')) THEN 'number'
            ELSE 'value' END AS kind
FROM d"""

# Which extracts hold each item, live or only obsolete.
SOURCE_COVERAGE = """
WITH u AS (
  SELECT item_number_itm AS item_number, 'master' AS src, stocking_type_code_stk IS DISTINCT FROM 'O' AS live
  FROM master_extract
  UNION ALL SELECT item_number, 'macp', stocking_type_code IS DISTINCT FROM 'O' FROM macp_extract
  UNION ALL SELECT item_number, 'sar100', stocking_type_code IS DISTINCT FROM 'O' FROM sar100_extract
)
SELECT item_number,
       bool_or(src = 'master') AS in_master, bool_or(src = 'macp') AS in_macp,
       bool_or(src = 'sar100') AS in_sar100,
       bool_or(src = 'master' AND live) AS live_master, bool_or(src = 'macp' AND live) AS live_macp,
       bool_or(src = 'sar100' AND live) AS live_sar100,
       CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM u GROUP BY item_number"""


def _dup_block(table, label, item, columns):
    diffs = " + ".join(f"CAST(count(DISTINCT {{'v': {c}}}) > 1 AS INTEGER)" for c in columns)
    return (f"SELECT '{label}' AS source, {item} AS item_number, count(*) AS rows, max(row_no) AS last_row_no, "
            f"CAST({diffs} AS INTEGER) AS differing_columns FROM {table} GROUP BY {item} HAVING count(*) >= 2")


# Items present in several rows of one extract.
DUPLICATE_ITEM_ROWS = "\nUNION ALL\n".join([
    _dup_block("master_extract", "master", "item_number_itm", MASTER_COLUMNS),
    _dup_block("macp_extract", "macp", "item_number", MACP_COLUMNS),
    _dup_block("sar100_extract", "sar100", "item_number", SAR100_COLUMNS),
])

# Items whose latest row is obsolete in one extract and not in another.
STOCKING_CONFLICTS = """
WITH m AS (SELECT item_number_itm AS item_number, arg_max({'s': stocking_type_code_stk}, row_no) AS st
           FROM master_extract GROUP BY 1),
c AS (SELECT item_number, arg_max({'s': stocking_type_code}, row_no) AS st FROM macp_extract GROUP BY 1),
s AS (SELECT item_number, arg_max({'s': stocking_type_code}, row_no) AS st FROM sar100_extract GROUP BY 1),
j AS (
  SELECT COALESCE(m.item_number, c.item_number, s.item_number) AS item_number,
         m.st AS ms, c.st AS cs, s.st AS ss
  FROM m FULL OUTER JOIN c ON m.item_number = c.item_number
  FULL OUTER JOIN s ON COALESCE(m.item_number, c.item_number) = s.item_number
)
SELECT item_number, ms.s AS master, cs.s AS macp, ss.s AS sar100 FROM j
WHERE (COALESCE(ms.s = 'O', false) OR COALESCE(cs.s = 'O', false) OR COALESCE(ss.s = 'O', false))
  AND ((ms IS NOT NULL AND ms.s IS DISTINCT FROM 'O') OR (cs IS NOT NULL AND cs.s IS DISTINCT FROM 'O')
       OR (ss IS NOT NULL AND ss.s IS DISTINCT FROM 'O'))"""


def _fill_block(table, label, columns):
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{label}' AS source, '{c}' AS \"column\", count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} = '') AS empty, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
            f"(count(*) - count(*) FILTER (WHERE {c} = '') - count(*) FILTER (WHERE {c} IS NULL))"
            f" / count(*) AS filled_share FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Fill profile of every extract column.
FIELD_FILL_RATES = "\nUNION ALL\n".join([
    _fill_block("master_extract", "master", MASTER_COLUMNS),
    _fill_block("macp_extract", "macp", MACP_COLUMNS),
    _fill_block("sar100_extract", "sar100", SAR100_COLUMNS),
])


def _obsolete_block(table, label, item, stock):
    return (f"SELECT '{label}' AS source, t.row_no, t.{item} AS item_number, "
            f"EXISTS (SELECT 1 FROM {table} u WHERE u.{item} = t.{item} AND u.{stock} IS DISTINCT FROM 'O') "
            f"AS hidden FROM {table} t WHERE t.{stock} = 'O'")


# Rows skipped as obsolete.
OBSOLETE_ITEMS = "\nUNION ALL\n".join([
    _obsolete_block("master_extract", "master", "item_number_itm", "stocking_type_code_stk"),
    _obsolete_block("macp_extract", "macp", "item_number", "stocking_type_code"),
    _obsolete_block("sar100_extract", "sar100", "item_number", "stocking_type_code"),
])

# The first 100 rows of each extract.
EXTRACT_HEAD = """
(SELECT 'master' AS source, row_no, item_number_itm AS item_number FROM master_extract ORDER BY row_no LIMIT 100)
UNION ALL
(SELECT 'macp', row_no, item_number FROM macp_extract ORDER BY row_no LIMIT 100)
UNION ALL
(SELECT 'sar100', row_no, item_number FROM sar100_extract ORDER BY row_no LIMIT 100)"""


def _short_block(table, label, item, columns):
    missing = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in columns)
    return (f"SELECT '{label}' AS source, row_no, {item} AS item_number, CAST({missing} AS INTEGER) AS missing "
            f"FROM {table} WHERE {missing} >= 1")


# Rows missing cells.
SHORT_ROW_REJECTS = "\nUNION ALL\n".join([
    _short_block("master_extract", "master", "item_number_itm", MASTER_COLUMNS),
    _short_block("macp_extract", "macp", "item_number", MACP_COLUMNS),
    _short_block("sar100_extract", "sar100", "item_number", SAR100_COLUMNS),
])

# Mismatch rows per chunk of 5,000 live Master items in code point order.
MISMATCH_CHUNKS = ALIGNED + """
, items AS (SELECT item_number_itm AS item_number,
                   (row_number() OVER (ORDER BY item_number_itm) - 1) // 5000 AS chunk FROM m),
r AS (SELECT a.item_number, items.chunk FROM a JOIN items USING (item_number) WHERE master <> sar100)
SELECT CAST(chunk AS BIGINT) AS chunk, min(item_number) AS first_item, max(item_number) AS last_item,
       count(*) AS rows
FROM r GROUP BY chunk"""

# Disagreements that MACP decides, as the cell to replace and its new text.
MISMATCH_REPAIRS = ALIGNED + """
, r AS (SELECT *, CASE WHEN macp = master THEN 'sar100' WHEN macp = sar100 THEN 'master' END AS source
        FROM a WHERE master <> sar100 AND '<<DNE>>' NOT IN (master, macp, sar100) AND macp <> '')
SELECT item_number, field, source, CASE source WHEN 'master' THEN master ELSE sar100 END AS old, macp AS new
FROM r WHERE source IS NOT NULL"""
