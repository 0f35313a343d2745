"""DuckDB statements stating what the rule-similarity jobs return."""

from rulefold.plans.squashing_sql import AIR_INSTANCES

FAMILY_MERGE_CANDIDATES = AIR_INSTANCES + """,
fb AS (SELECT DISTINCT family, body FROM fi),
sizes AS (SELECT family, count(*) AS n FROM fb GROUP BY family),
pairs AS (
  SELECT a.family AS family_a, b.family AS family_b, count(*) AS shared
  FROM fb a JOIN fb b ON a.body = b.body AND a.family < b.family
  GROUP BY ALL
)
SELECT p.family_a, p.family_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM pairs p JOIN sizes sa ON sa.family = p.family_a JOIN sizes sb ON sb.family = p.family_b
WHERE p.shared / (sa.n + sb.n - p.shared) >= 0.5
"""
