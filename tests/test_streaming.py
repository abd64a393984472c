"""Test that streaming output is independent of arrival order and of where a query fails."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_tables
from tests.awkward_tables import money
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import stop_at_commit
from tillcast.reports import equivalent_sql
from tillcast.sources.schemas import TABLES
from tillcast.streaming import (
    daily_sales,
    forecast_error,
    order_intake,
    shipment_rules,
    weekly_revenue,
)
from tillcast.streaming.runtime import StreamOptions, output_table

OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one of two overlapping, shuffled input batches of a table."""
    tables = awkward_tables.generate_tables()

    def write_batch(name, batch_index):
        rows = Random(5).sample(tables[name], len(tables[name]))
        batch_rows = rows[len(rows) // 3 :] if batch_index else rows[: len(rows) // 2]
        awkward_tables.write(
            tmp_path / name / f"part-{batch_index}", {name: batch_rows}
        )

    return write_batch


def run_with_restart(start_query, deliver_next, after):
    """Process one batch, simulate a failure while committing the next, then restart the query."""
    start_query().awaitTermination()
    deliver_next()
    with stop_at_commit("table/_pending", after), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_order_intake_deduplicates_across_restarts(
    spark, awkward_dir, tmp_path, deliver
):
    for batch_index in (1, 0):
        deliver("shop_orders", batch_index)
        input_dir = tmp_path / "shop_orders"
        order_intake.start_order_intake(
            spark, input_dir, tmp_path, OPTIONS
        ).awaitTermination()
    sql = equivalent_sql(order_intake.stream_order_intake)
    assert_matches_sql(
        order_intake.read_stored_orders(spark, tmp_path), awkward_dir, sql
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_daily_sales_resume_after_failure(spark, awkward_dir, tmp_path, deliver):
    deliver("order_items", 0)
    input_dir = tmp_path / "order_items"
    run_with_restart(
        lambda: daily_sales.start_daily_sales(
            spark, input_dir, awkward_dir, tmp_path, OPTIONS
        ),
        lambda: deliver("order_items", 1),
        after=False,
    )
    sql = equivalent_sql(daily_sales.stream_daily_sales)
    assert_matches_sql(output_table(spark, tmp_path).read(), awkward_dir, sql)


def test_items_are_buffered_until_orders_and_products_arrive(
    spark, awkward_dir, tmp_path, deliver
):
    tables = awkward_tables.generate_tables()
    input_dir = tmp_path / "order_items"
    partial_tables = tables | {
        name: tables[name][::2] for name in ("shop_orders", "products")
    }
    for batch_index, lookup_tables in enumerate([partial_tables, tables]):
        data_dir = awkward_tables.write(tmp_path / "known", lookup_tables)
        deliver("order_items", batch_index)
        daily_sales.start_daily_sales(
            spark, input_dir, data_dir, tmp_path, OPTIONS
        ).awaitTermination()
    sql = equivalent_sql(daily_sales.stream_daily_sales)
    assert_matches_sql(output_table(spark, tmp_path).read(), awkward_dir, sql)


def order_of(order_id):
    return order_id, date(2022, 1, 5), 1, 1, None, None, None, datetime(2022, 1, 5)


def test_buffered_items_are_not_rewritten_until_one_matches(spark, tmp_path):
    lookup_tables = {
        "products": [(1, None, "A", *[None] * 5)],
        "zip_areas": [(1, None, "North", None)],
    }

    def run_batch(batch_index, order_ids, item_keys):
        data_dir = tmp_path / "known"
        input_dir = tmp_path / "order_items"
        awkward_tables.write(
            data_dir, lookup_tables | {"shop_orders": list(map(order_of, order_ids))}
        )
        items = [(*key, 1, money(10), money(0), None, None) for key in item_keys]
        awkward_tables.write(input_dir / str(batch_index), {"order_items": items})
        daily_sales.start_daily_sales(
            spark, input_dir, data_dir, tmp_path, OPTIONS
        ).awaitTermination()
        return sorted(
            row.order_id for row in spark.read.parquet(f"{tmp_path}/waiting").collect()
        )

    assert run_batch(0, [1], [(1, 1), (1, None), (99, 1)]) == [99]
    assert run_batch(1, [1], [(2, 1)]) == [2, 99]
    assert run_batch(2, [1, 2, 3], [(3, 1)]) == [2, 99]
    assert_rows_equal(output_table(spark, tmp_path).read().select("line_count"), [(3,)])
    assert len(output_table(spark, tmp_path).notes()["waiting"]) == 1


def test_small_batch_reads_only_matching_history_partitions(spark, tmp_path):
    def run_batch(batch_index, order_ids, shipped_order_ids):
        shipments = [
            (order_id, "2022-01-04", None, None) for order_id in shipped_order_ids
        ]
        tables = {"shipments": shipments, "shop_orders": list(map(order_of, order_ids))}
        for name, rows in tables.items():
            awkward_tables.write(tmp_path / name / str(batch_index), {name: rows})
        paths = *(tmp_path / name for name in tables), tmp_path
        shipment_rules.start_shipment_rule_monitor(
            spark, *paths, OPTIONS, 100
        ).awaitTermination()

    run_batch(0, [5, 105, 205], [106, 206])
    for path in tmp_path.glob("history/key_range=[02]/*/*.parquet"):
        path.write_text("made unreadable for the test")
    run_batch(1, [106], [105])
    assert_rows_equal(
        output_table(spark, tmp_path).read(), [(date(2022, 1, 31), 2, 2, 0)]
    )


def test_replayed_batch_still_updates_state(spark, awkward_dir, tmp_path, deliver):
    def run_query():
        input_dir = tmp_path / "daily_ledger"
        weekly_revenue.start_weekly_revenue(
            spark, input_dir, tmp_path, OPTIONS
        ).awaitTermination()

    deliver("daily_ledger", 0)
    with stop_at_commit("table/_pending", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_query()
    deliver("daily_ledger", 1)
    run_query()
    sql = equivalent_sql(weekly_revenue.stream_weekly_revenue)
    assert_matches_sql(output_table(spark, tmp_path).read(), awkward_dir, sql)


@pytest.mark.parametrize("after", [False, True])
def test_shipments_join_orders_across_restarts(
    spark, awkward_dir, tmp_path, deliver, after
):
    table_names = ("shipments", "shop_orders")
    input_dirs = [tmp_path / name for name in table_names]

    def deliver_both(batch_index):
        for name in table_names:
            deliver(name, batch_index)

    deliver_both(0)
    run_with_restart(
        lambda: shipment_rules.start_shipment_rule_monitor(
            spark, *input_dirs, tmp_path, OPTIONS
        ),
        lambda: deliver_both(1),
        after,
    )
    sql = equivalent_sql(shipment_rules.stream_shipment_rule_monitor)
    assert_matches_sql(output_table(spark, tmp_path).read(), awkward_dir, sql)


def test_forecast_error_monitor_resumes_with_stored_model(
    spark, awkward_dir, tmp_path, deliver
):
    paths = tmp_path / "daily_ledger", tmp_path / "model", tmp_path
    forecast_error.store_baseline(spark, awkward_dir, tmp_path / "model")
    deliver("daily_ledger", 1)
    run_with_restart(
        lambda: forecast_error.start_forecast_error_monitor(spark, *paths, OPTIONS),
        lambda: deliver("daily_ledger", 0),
        after=True,
    )
    sql = equivalent_sql(forecast_error.stream_forecast_error_monitor)
    assert_matches_sql(output_table(spark, tmp_path).read(), awkward_dir, sql)


def test_rejects_output_table_without_matching_checkpoint(spark, tmp_path, deliver):
    table = output_table(spark, tmp_path)
    input_dir = tmp_path / "daily_ledger"
    table.create_if_missing(TABLES["daily_ledger"].schema, "sale_date")
    table.annotate({"batch_id": 41})
    deliver("daily_ledger", 0)
    with pytest.raises(StreamingQueryException, match="don't belong together"):
        weekly_revenue.start_weekly_revenue(
            spark, input_dir, tmp_path, OPTIONS
        ).awaitTermination()
