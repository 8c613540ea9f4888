"""Each job that has reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from clicktrail import runs
from clicktrail.plans.sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(name, spark, sf001, duck):
    assert_same(getattr(runs, name)(spark, sf001), duck, SQL[name])


@pytest.mark.parametrize("hub_degree", [1, 2, 3, 5])
def test_two_hop_reach_through_hubs(spark, sf001, duck, hub_degree):
    """With a low hub threshold most middles are hubs, exercising the hub-set path."""
    from clicktrail.plans import friends

    pairs = runs.Tables(spark, sf001).user_friends()
    assert_same(friends.friend_reach_two_hops(pairs, hub_degree=hub_degree), duck, SQL["friend_reach_two_hops"])
