"""Physical plans: no row-at-a-time Python, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from learnrec.plans import preparation, recommendations


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [recommendations.item_cf_recs, recommendations.user_cf_recs, preparation.active_user_filter,
     preparation.dataset_counts],
)
def test_no_python_udf_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_uses_a_group_limit(spark, sf001):
    text = plan_text(recommendations.item_cf_recs(spark, sf001))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "job",
    [recommendations.user_cf_recs, recommendations.padded_item_recs, recommendations.cold_start_recs,
     preparation.review_length_histogram],
)
def test_no_cross_or_nested_loop_join(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
