import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from rulefold.layouts import AIR
from rulefold.operators import squash as sq
from rulefold.operators.components import connected_components
from rulefold.plans import family_prediction as fp
from rulefold.plans import rule_similarity as plans
from rulefold.plans import rule_similarity_sql as sql
from rulefold.plans import squashing
from rulefold.sources.tables import Tables


@pytest.mark.parametrize("which", ["small", "odd"])
def test_family_merge_candidates(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(plans.family_merge_candidates(spark, folder), folder, sql.FAMILY_MERGE_CANDIDATES)


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_item_rule_clusters_against_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = squashing.air_membership(spark, folder).select("family", "item_number", "rule_id").collect()
    want = {}
    for family in {r.family for r in rows}:
        mine = [r for r in rows if r.family == family]
        edges = [(("i", r.item_number), ("b", r.rule_id)) for r in mine]
        roots = _union_find(edges)
        members = {}
        for r in mine:
            members.setdefault(roots[("i", r.item_number)], set()).add(r.item_number)
        for items in members.values():
            least = min(items)
            for item in items:
                want[(family, item)] = (least, len(items))
    got = {(r.family, r.item_number): (r.cluster, r.cluster_size)
           for r in plans.item_rule_clusters(spark, folder).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # made-up chain a0-a1-...-a39 linked through consecutive shared groups
    edges = [("f", f"a{i:02d}", i) for i in range(40)] + [("f", f"a{i + 1:02d}", i) for i in range(39)]
    edges += [("g", "z", 0), ("g", "y", 1)]
    df = spark.createDataFrame(edges, "family string, item string, grp long")
    got = {(r.family, r.item): r.label for r in connected_components(df, ["family"], "item", "grp").collect()}
    assert all(got[("f", f"a{i:02d}")] == "a00" for i in range(40))
    assert got[("g", "z")] == "z" and got[("g", "y")] == "y"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_similar_rule_bodies_against_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    bodies = squashing.air_body_summary(spark, folder).select("family", "rule_id", "body").collect()
    exact = {}
    by_family = {}
    for r in bodies:
        by_family.setdefault(r.family, []).append((r.rule_id, {tuple(line) for line in r.body}))
    for family, items in by_family.items():
        for (ra, a), (rb, b) in combinations(sorted(items, key=lambda x: x[0]), 2):
            exact[(family, ra, rb)] = len(a & b) / len(a | b)
    got = {(r.family, r.rule_id_a, r.rule_id_b): r.jaccard
           for r in plans.similar_rule_bodies(spark, folder).collect()}
    for key, j in exact.items():
        if j >= 0.8:
            assert key in got
    for key, j in got.items():
        assert exact[key] >= 0.6 and abs(exact[key] - j) < 1e-12


@pytest.mark.parametrize("which,learnable_only", [("medium", False), ("small", True)])
def test_family_from_rules_holdout_accuracy(spark, request, which, learnable_only):
    """Hold out a random 10% of training items; 90% must get their true family back.

    At the smallest scale some families have a single item, so holding it out
    leaves nothing to learn from; there only items whose family keeps a
    training item are scored.
    """
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    instances = sq.rule_instances(sq.rule_lines(t.air_rules, t.air_values, AIR), AIR).checkpoint()
    single = (t.item_families.where(F.col("configured_family").isNotNull()).groupBy("item_number")
              .agg(F.countDistinct("configured_family").alias("k"), F.min("configured_family").alias("family"))
              .where("k = 1").join(instances.select("item_number").distinct(), "item_number", "left_semi"))
    truth = {r.item_number: r.family for r in single.collect()}
    held = set(random.Random(7).sample(sorted(truth), max(1, len(truth) // 10)))
    held_df = spark.createDataFrame([(i,) for i in sorted(held)], "item_number string")
    dim = t.item_families.join(held_df, "item_number", "left_anti")
    got = {r.item_number: r for r in fp.predict_families(instances, dim, held_df).collect()}
    assert set(got) == held
    scored = held
    if learnable_only:
        kept = {truth[i] for i in truth if i not in held}
        scored = {i for i in held if truth[i] in kept}
    right = sum(got[i].family == truth[i] for i in scored)
    assert right >= 0.9 * len(scored), (right, len(scored))
    assert all(0.0 <= r.confidence <= 1.0 for r in got.values())


def test_family_from_rules_covers_unlabelled_items(spark, small):
    t = Tables(spark, small)
    want = {r.item_number for r in t.air_rules.where("item_number IS NOT NULL").select("item_number").distinct()
            .join(t.item_families, "item_number", "left_anti").collect()}
    got = fp.family_from_rules(spark, small).collect()
    assert {r.item_number for r in got} == want
    assert all(r.family is not None for r in got)
