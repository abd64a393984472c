"""Tests that each report with an equivalent SQL query matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.comparison import assert_matches_sql
from tests.plans import plan_of, record_checkpoints, find_unscalable_operators
from tillcast.reports import all_reports, equivalent_sql

REPORTS = all_reports()
REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if equivalent_sql(report)]


@pytest.fixture(scope="module")
def checkpointed():
    """Record every intermediate DataFrame that the reports checkpoint."""
    with pytest.MonkeyPatch.context() as patch:
        yield record_checkpoints(patch)


@pytest.fixture(scope="module")
def comparisons(request, spark, checkpointed):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""

    def compare(name, data_dir):
        result = REPORTS[name](spark, data_dir)
        assert_matches_sql(result, data_dir, equivalent_sql(REPORTS[name]))
        return result

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_report_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "retail_dir", "empty_dir"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_its_sql(comparisons, name, tables):
    assert find_unscalable_operators(plan_of(comparisons[name, tables].result())) == []


def test_intermediate_plans_have_no_unscalable_operators(comparisons, checkpointed):
    wait(comparisons.values())
    assert [
        plan for plan in map(plan_of, checkpointed) if find_unscalable_operators(plan)
    ] == []


def test_plan_check_detects_unpartitioned_window_and_non_equi_join(spark):
    df = spark.range(10)
    assert find_unscalable_operators(
        plan_of(df.selectExpr("rank() OVER (ORDER BY id)"))
    )
    assert find_unscalable_operators(
        plan_of(df.join(df.toDF("other")).filter("id < other"))
    )
