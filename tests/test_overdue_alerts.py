"""Tests for overdue alerts: stream/batch parity, failure recovery and state cleanup."""

from datetime import date, datetime, timedelta
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.plans import plan_of
from tests.stops import SimulatedJobFailure
from tillcast.reports import equivalent_sql
from tillcast.sources import filesystem
from tillcast.streaming import overdue_alerts
from tillcast.streaming.overdue_alerts import (
    read_state,
    read_late_rows,
    start_overdue_alerts,
    read_alerts,
    stream_overdue_alerts,
)
from tillcast.streaming.runtime import StreamOptions


def day(offset):
    return date(2019, 1, 1) + timedelta(offset)


def order(order_id, order_day, load_day, status="completed"):
    loaded_at = datetime(2019, 1, 1, order_id % 24) + timedelta(load_day)
    return order_id, day(order_day), 7, None, status, None, None, loaded_at


def make_shipment(order_id, ship_day):
    return order_id, day(ship_day).isoformat(), None, None


class StreamHarness:
    """Writes order and shipment input files and runs the alert stream over them."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()

    def deliver(self, orders=(), shipments=()):
        for name, rows in (("shop_orders", orders), ("shipments", shipments)):
            awkward_tables.write(
                self.folder / name / str(next(self.numbers)), {name: rows}
            )
        return self

    def run(self, closing=False):
        """Process all available input and return the sorted order IDs of all alerts so far."""
        input_dirs = self.folder / "shop_orders", self.folder / "shipments"
        options = StreamOptions(state_partitions=1)
        query = start_overdue_alerts(
            self.spark, *input_dirs, self.folder, options, closing=closing
        )
        query.awaitTermination()
        return sorted(
            row.order_id for row in read_alerts(self.spark, self.folder).collect()
        )

    def state_rows(self):
        """Count the orders and shipments in all state files, including earlier batches."""
        path = str(self.folder / "state")
        return self.spark.read.parquet(path, recursiveFileLookup=True).count()


@pytest.fixture
def shop(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_uneven_micro_batches_match_batch_result_with_bounded_state(
    spark, shop, tmp_path
):
    rng, orders, shipments = Random(0), [], []
    for order_id in range(3000):
        order_day = order_id // 5
        status = rng.choice(["completed", None, "cancelled", "Unpaid"])
        load_delay = rng.choice([0, 0, 0, 1, 8, 29, 30, 31, 90, -20])
        orders += [
            order(order_id, order_day, order_day + load_delay, status)
        ] * rng.choice([1, 1, 2])
        for ship_delay in rng.sample([-1, 0, 3, 7, 8, 40], rng.randint(0, 2)):
            shipments += [make_shipment(order_id, order_day + ship_delay)] * rng.choice(
                [1, 2]
            )
    orders += [order(5000, 590, 3), order(5001, 590, 3)]
    shipments += [make_shipment(5000, 591)]

    def write_batch(load_days, ship_days):
        return shop.deliver(
            [row for row in orders if (row[-1].date() - day(0)).days in load_days],
            [
                row
                for row in shipments
                if (date.fromisoformat(row[1]) - day(0)).days in ship_days
            ],
        )

    # Shipments start ahead of orders in event time. Each batch overlaps the previous by one day.
    write_batch(range(-99, 151), range(-9, 261)).run()
    write_batch(range(150, 301), range(260, 301)).run()
    midpoint_state_size = shop.state_rows()
    alerts_before_close = write_batch(range(300, 551), range(300, 551)).run()
    assert 0 < shop.state_rows() < 1.3 * midpoint_state_size < len(orders) / 4

    write_batch(range(550, 999), range(550, 999))
    assert len(alerts_before_close) > 0.8 * len(shop.run(closing=True))
    tables_dir = awkward_tables.write(
        tmp_path / "all", {"shop_orders": orders, "shipments": shipments}
    )
    batch_sql = equivalent_sql(stream_overdue_alerts)
    assert_matches_sql(read_alerts(spark, tmp_path), tables_dir, batch_sql)
    assert shop.state_rows() == read_late_rows(spark, tmp_path).count() == 0


def test_restart_emits_no_duplicates_and_quarantines_late_rows(spark, shop, tmp_path):
    initial_orders = [
        order(1, 0, 0),
        order(2, 0, 0),
        order(3, 0, 40),
        order(4, 95, 100),
    ]
    assert shop.deliver(
        initial_orders, [make_shipment(2, 7), make_shipment(9, 100)]
    ).run() == [1, 3]

    shop.deliver(
        [order(5, 10, 10), order(6, 50, 101)],
        [make_shipment(1, 2), (4, "pending", None, None)],
    )
    original_publish = filesystem.publish

    def fail_after_first_publish(*args):
        original_publish(*args)
        raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "publish", fail_after_first_publish)
        shop.run()
    assert shop.run(closing=True) == [1, 3, 4, 6]
    assert_rows_equal(
        read_late_rows(spark, tmp_path),
        [(5, 7, day(10), None), (1, None, None, day(2))],
    )


def test_finalized_backlog_is_not_stored_in_state(spark, shop, tmp_path):
    orders = [order(n, 0, 0) for n in range(500)] + [order(500, 200, 200)]
    shipments = [make_shipment(n, 2) for n in range(1, 500)] + [make_shipment(501, 200)]
    assert shop.deliver(orders, shipments).run() == [0]
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert_rows_equal(read_state(spark, tmp_path).select("order_id"), [(500,), (501,)])


def test_deduplication_and_join_reuse_the_same_shuffle(shop, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, staged = [], overdue_alerts.staged
    monkeypatch.setattr(
        overdue_alerts, "staged", lambda df: plans.append(plan_of(df)) or staged(df)
    )
    orders = [order(1, 0, 0), order(2, 0, 0)] * 2
    shipments = [make_shipment(2, 7), make_shipment(1, 8)] * 2
    assert shop.deliver(orders, shipments).run(closing=True) == [1]
    assert [plan.count("Exchange") for plan in plans] == [0, 2]
