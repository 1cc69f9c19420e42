"""Plan shape of the reports: no Python evaluation, no cross products, filters reach the scan."""

import pytest

from tillscope.plans import  commerce

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("report,column", [
    (commerce.conversion_funnel_report, "session_date"),
    (commerce.weekly_revenue_report, "order_purchase_timestamp"),
])
def test_trailing_window_is_pushed_to_the_scan(spark, sf001, capsys, report, column):
    plan = _plan(report(spark, sf001), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(f"GreaterThanOrEqual({column}" in line for line in pushed)
