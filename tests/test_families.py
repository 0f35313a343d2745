import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rulefold.plans import families as plans
from rulefold.plans import families_sql as sql
from rulefold.plans import line_quality as lq
from rulefold.plans import line_quality_sql as lq_sql
from rulefold.plans import squashing

CASES = [
    ("family_split_air", plans.family_split_air, sql.FAMILY_SPLIT_AIR),
    ("family_split_cser", plans.family_split_cser, sql.FAMILY_SPLIT_CSER),
    ("family_split_manifest", plans.family_split_manifest, sql.FAMILY_SPLIT_MANIFEST),
    ("family_batch_progress", plans.family_batch_progress, sql.FAMILY_BATCH_PROGRESS),
    ("unlisted_families", plans.unlisted_families, sql.UNLISTED_FAMILIES),
    ("items_without_family", plans.items_without_family, sql.ITEMS_WITHOUT_FAMILY),
    ("items_in_many_families", plans.items_in_many_families, sql.ITEMS_IN_MANY_FAMILIES),
    ("family_name_conflicts", plans.family_name_conflicts, sql.FAMILY_NAME_CONFLICTS),
    ("item_number_collisions", lq.item_number_collisions, lq_sql.ITEM_NUMBER_COLLISIONS),
    ("seq_text_variants", lq.seq_text_variants, lq_sql.SEQ_TEXT_VARIANTS),
    ("second_item_usage", lq.second_item_usage, lq_sql.SECOND_ITEM_USAGE),
    ("rule_line_rejects", lq.rule_line_rejects, lq_sql.RULE_LINE_REJECTS),
    ("values_without_rules", lq.values_without_rules, lq_sql.VALUES_WITHOUT_RULES),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, statement)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_items_against_exact_shares(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duck(folder, "SELECT item_number, count(*), (SELECT count(*) FROM air_rules) "
                           "FROM air_rules WHERE item_number IS NOT NULL GROUP BY item_number")
    got = {r.item_number: r.lines_estimate for r in lq.heavy_items(spark, folder).collect()}
    for item, n, total in rows:
        share = n / total
        if share >= 0.01:
            assert item in got and abs(got[item] - n) <= 0.001 * total
        if share < 0.005:
            assert item not in got
    assert got


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_bodies_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    inst = squashing.rule_instances_air(spark, folder)
    exact = {r.family: (r.n, r.bodies) for r in
             inst.groupBy("family").agg(F.count(F.lit(1)).alias("n"),
                                        F.countDistinct("body").alias("bodies")).collect()}
    got = squashing.approx_distinct_bodies(spark, folder).collect()
    assert {r.family for r in got} == set(exact)
    close = 0
    for r in got:
        n, bodies = exact[r.family]
        assert r.instances == n
        err = abs(r.bodies_estimate - bodies) / bodies
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(got)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lines_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    inst = squashing.rule_instances_air(spark, folder)
    counts = {}
    for r in inst.select("family", "lines").collect():
        counts.setdefault(r.family, []).append(r.lines)
    got = squashing.lines_per_instance_quantiles(spark, folder).collect()
    assert {r.family for r in got} == set(counts)
    for r in got:
        values = sorted(counts[r.family])
        n = len(values)
        assert r.instances == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
