import pytest

from oracle import assert_same
from rulefold.plans import workbook_upkeep as upkeep
from rulefold.plans import workbook_upkeep_sql as sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rule_changes_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(upkeep.squashed_rule_changes(spark, folder), folder, sql.SQUASHED_RULE_CHANGES) > 0
