"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import contextlib
import io

import pytest

from ledgerline.plans import (cardholders, events_batch, extras, payments, quality, risk_jobs,
                              risk_reports, table_queries)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", [
    risk_reports.high_risk_customers_query, risk_reports.daily_risk_summary_query,
    risk_reports.customer_risk_profile, payments.lookup_join_query, payments.count_by_group_query,
     cardholders.mask_table_query,
    quality.quality_log_query, quality.null_profile_query, extras.top_risk_triggers_query,
    extras.event_category_query, table_queries.dedup_ordered_query, table_queries.flag_pii_query,
    table_queries.stream_decode_events_query, table_queries.dead_letter_split_query,
    risk_jobs.cast_numeric_query, events_batch.encode_messages_query,
])
def test_no_python_in_batch_plans(spark, medium, fn):
    if fn is risk_reports.customer_risk_profile:
        df = fn(spark.read.parquet(f"{medium}/risk_history.parquet"))
    else:
        df = fn(spark, medium)
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, medium):
    plan = plan_of(risk_reports.high_risk_customers_query(spark, medium))
    assert "PushedFilters: [IsNotNull(riskScore), IsNotNull(riskTriggerDate), GreaterThan(riskScore,50.00)" in plan
    assert "ReadSchema: struct<customerLpid:string,riskScore:decimal(10,2),riskTriggerDate:timestamp," \
           "riskIndicator:string>" in plan
    day = plan_of(events_batch.scan_lookback_query(spark, medium))
    assert "EqualTo(event_date,2025-02-14)" in day or "GreaterThanOrEqual(event_date,2025-02-14)" in day


def test_hot_key_dedup_is_combined_before_the_shuffle(spark, medium):
    plan = plan_of(table_queries.dedup_ordered_query(spark, medium))
    assert plan.count("Aggregate") >= 2 and "Window" not in plan


def test_fixed_size_tables_are_broadcast(spark, medium):
    assert "BroadcastHashJoin" in plan_of(payments.lookup_join_query(spark, medium))
    assert "BroadcastHashJoin" in plan_of(events_batch.exclude_holidays_query(spark, medium))
