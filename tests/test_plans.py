"""Plan checks: the jobs stay on the JVM and window over partitions.

No physical plan may contain a Python UDF operator.  A window without a
partition key gathers its input in one task, so it is allowed only where
the input is a small summary (one row per campaign or per channel).
"""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from clicktrail import runs

BATCH_JOBS = [
    "campaign_conversion", "approx_campaign_reach", "campaign_conversion_documents", "campaign_conversion_graph",
    "build_users", "build_user_devices", "build_user_friends", "build_categories", "build_products",
    "build_events", "build_campaigns", "build_messages", "build_bulk_attributes", "build_subject_attributes",
    "decode_client_ids", "top_products", "top_products_documents", "recommendation_lists",
    "product_event_counts", "category_revenue", "price_quantiles_by_category", "session_summary",
    "user_documents", "product_documents", "event_documents", "message_documents", "campaign_documents",
    "user_nodes", "category_nodes", "product_nodes", "campaign_nodes", "message_nodes", "device_nodes",
    "friend_edges", "belongs_to_edges", "sent_message_edges", "has_device_edges", "device_received_edges",
    "user_received_edges", "performed_event_edges", "purchase_ratio", "reach_by_campaign_type",
    "campaigns_by_channel", "reach_by_channel", "channel_reach_share", "conversion_preview",
    "timing_summary", "timing_matrix", "campaign_engagement_funnel", "daily_sends_by_channel", "client_engagement_history", "campaign_revenue_attribution",
    "friend_reach_two_hops", "user_friend_counts", "audit_not_null", "audit_unique_keys",
    "audit_foreign_keys", "audit_types", "load_row_counts",
]

# Jobs whose unpartitioned window runs over a per-campaign or per-channel summary.
SMALL_WINDOWS = {"channel_reach_share", "conversion_preview"}

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="extended")
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]


def plan_nodes(df):
    """Every operator of the physical plan Spark planned, walked through the JVM objects."""
    stack, nodes = [df._jdf.queryExecution().sparkPlan()], []
    while stack:
        node = stack.pop()
        nodes.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return nodes


def unpartitioned_windows(df) -> int:
    return sum(
        1
        for n in plan_nodes(df)
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    )


def test_window_check_sees_an_unpartitioned_window(spark, sf0001):
    assert unpartitioned_windows(runs.conversion_preview(spark, sf0001)) > 0
    assert unpartitioned_windows(runs.top_products(spark, sf0001)) == 0


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_on_the_jvm(spark, sf0001, name):
    df = getattr(runs, name)(spark, sf0001)
    plan = physical_plan(df)
    assert not any(op in plan for op in PYTHON_OPERATORS), name
    if name not in SMALL_WINDOWS:
        assert unpartitioned_windows(df) == 0, f"{name} windows without a partition key"
