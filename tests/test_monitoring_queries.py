"""Served-list metrics, drift and metric-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shoprec.plans import monitoring
from shoprec.plans.sql import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

NAMES = [
    "performance_metrics", "ranking_mrr_precision_recall", "recommendation_ctr_conversion",
    "uncertainty_business_metrics", "uncertainty_summary", "reference_profile", "ks_drift", "moment_drift",
    "drift_verdict", "recent_metrics", "retraining_decision", "metrics_summary", "uncertainty_alerts",
    "served_list_diversity", "purchase_attribution",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    assert_matches(getattr(monitoring, name)(spark, root), reference_sql(name), con)
