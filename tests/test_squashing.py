import pytest

from oracle import assert_same
from rulefold.plans import squashing as plans
from rulefold.plans import squashing_sql as sql

CASES = [
    ("squash_air", plans.squash_air, sql.SQUASH_AIR),
    ("squash_cser", plans.squash_cser, sql.SQUASH_CSER),
    ("squash_air_no_values", plans.squash_air_no_values, sql.SQUASH_AIR_NO_VALUES),
    ("rule_instances_air", plans.rule_instances_air, sql.RULE_INSTANCES_AIR),
    ("rule_membership_air", plans.rule_membership_air, sql.RULE_MEMBERSHIP_AIR),
    ("rule_frequency_rank_air", plans.rule_frequency_rank_air, sql.RULE_FREQUENCY_RANK_AIR),
    ("family_rule_stats", plans.family_rule_stats, sql.FAMILY_RULE_STATS),
    ("top_rules_per_family", plans.top_rules_per_family, sql.TOP_RULES_PER_FAMILY),
    ("unrouted_rules", plans.unrouted_rules, sql.UNROUTED_RULES),
    ("item_rule_profile", plans.item_rule_profile, sql.ITEM_RULE_PROFILE),
    ("identical_rule_sets", plans.identical_rule_sets, sql.IDENTICAL_RULE_SETS),
    ("shared_rules_across_families", plans.shared_rules_across_families, sql.SHARED_RULES_ACROSS_FAMILIES),
    ("order_variant_rules", plans.order_variant_rules, sql.ORDER_VARIANT_RULES),
    ("squash_cser_no_values", plans.squash_cser_no_values, sql.SQUASH_CSER_NO_VALUES),
    ("rule_membership_cser", plans.rule_membership_cser, sql.RULE_MEMBERSHIP_CSER),
    ("family_rule_stats_cser", plans.family_rule_stats_cser, sql.FAMILY_RULE_STATS_CSER),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, statement) > 0
