import pytest

from ledgerline.plans import risk_reports as rr
from oracle import assert_same, spark_rows


@pytest.mark.parametrize("fn,sql,ordered", [
    (rr.high_risk_customers_query, rr.HIGH_RISK_CUSTOMERS_SQL, True),
    (rr.top_high_risk_customers_query, rr.TOP_HIGH_RISK_CUSTOMERS_SQL, True),
    (rr.daily_risk_summary_query, rr.DAILY_RISK_SUMMARY_SQL, True),
    (rr.daily_transaction_summary_query, rr.DAILY_TRANSACTION_SUMMARY_SQL, True),
    (rr.risk_distribution_query, rr.RISK_DISTRIBUTION_SQL, False),
    (rr.latest_rows_query, rr.LATEST_ROWS_SQL, True),
    (rr.run_history_query, rr.RUN_HISTORY_SQL, True),
    (rr.customer_risk_profile_query, rr.CUSTOMER_RISK_PROFILE_SQL, False),
])
@pytest.mark.parametrize("table_set", ["medium", "odd"])
def test_report_matches_sql(spark, request, fn, sql, ordered, table_set):
    root = request.getfixturevalue(table_set)
    assert_same(fn(spark, root), sql, root, ordered=ordered)


def test_scores_above_sorted_and_complete(spark, odd):
    df = rr.scores_above_query(spark, odd)
    assert_same(df, rr.SCORES_ABOVE_SQL, odd, ordered=False)
    scores = [r[1] for r in spark_rows(df)]
    assert scores == sorted(scores, reverse=True)


def test_approximate_summary_within_bound(spark, medium):
    exact = {r[0]: r for r in spark_rows(rr.daily_risk_summary_query(spark, medium))}
    approx = {r[0]: r for r in spark_rows(rr.daily_risk_summary_approx_query(spark, medium))}
    assert exact.keys() == approx.keys()
    for day, row in approx.items():
        ref = exact[day]
        assert abs(row[2] - ref[2]) <= 0.05 * ref[2]
        assert row[:2] == ref[:2] and row[3:] == ref[3:]


def test_high_risk_window_excludes_single_trigger(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [  # made-up stored risk rows
        ("A", Decimal("60.00"), dt.datetime(2025, 3, 1, 0, 0, 0), "MEDIUM"),
        ("A", Decimal("80.00"), dt.datetime(2025, 3, 20), "HIGH"),
        ("B", Decimal("90.00"), dt.datetime(2025, 3, 20), "HIGH"),
        ("B", Decimal("50.00"), dt.datetime(2025, 3, 21), "MEDIUM"),
        ("C", Decimal("70.00"), dt.datetime(2025, 2, 28, 23, 59, 59), "MEDIUM"),
        ("C", Decimal("70.00"), dt.datetime(2025, 3, 5), "MEDIUM"),
    ]
    df = spark.createDataFrame(rows, "customerLpid string, riskScore decimal(10,2), "
                                     "riskTriggerDate timestamp, riskIndicator string")
    out = spark_rows(rr.high_risk_customers(df))
    assert [r[0] for r in out] == ["A"]
    assert out[0][1] == 2 and out[0][4] == ("HIGH", "MEDIUM")
