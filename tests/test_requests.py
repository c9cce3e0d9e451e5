"""Lists for requested learners, and the walk-forward test against one model for each year."""

from __future__ import annotations

import pytest
from learnrec.operators.recommend import item_cf_recs
from learnrec.plans import recommendations, recommendations_sql, training
from learnrec.sources import tables
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_requested_learners_get_their_lists_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(recommendations.recs_for_learners(spark, data_dir), duck(data_dir, recommendations_sql.RECS_FOR_LEARNERS))
    assert_same(recommendations.unserved_requests(spark, data_dir), duck(data_dir, recommendations_sql.UNSERVED_REQUESTS))


def test_users_limit_the_user_based_lists_too(spark, sf001):
    data = training.load(spark, sf001)
    some = data.cells.select("user_id").distinct().orderBy("user_id").limit(7)
    every = recommendations.recommend(data, "user")
    wanted = every.join(some, "user_id", "left_semi").select(*every.columns)
    assert_same(recommendations.recommend(data, "user", users=some.union(some)), wanted.toPandas())
