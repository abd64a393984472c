"""Hand-computed outlier tests for values less than a cent from the IQR fences."""

import pytest

from tests import awkward_tables
from tests.awkward_tables import money
from tests.comparison import assert_rows_equal
from tillcast.operators.quantiles import box_stats
from tillcast.plans.pricing import approx_line_value_fences, line_value_outliers

# The quartiles are 10.00 and 10.01, so the fences are 9.985 and 10.025.
NET_AMOUNTS = [money(net) for net in ("9.98", "10.00", "10.00", "10.01", "10.03")]


@pytest.mark.parametrize("sign", [1, -1])
def test_values_half_a_cent_outside_fences_are_outliers(spark, tmp_path, sign):
    items = [
        (order, 1, sign, net, money(0), None, None)
        for order, net in enumerate(NET_AMOUNTS)
    ]
    product = (1, "Shirt", "Everyday", *[None] * 5)
    data_dir = awkward_tables.write(
        tmp_path, {"order_items": items, "products": [product]}
    )
    outliers = line_value_outliers(spark, data_dir).select("net")
    assert outliers.dtypes == [("net", "decimal(38,2)")]
    assert_rows_equal(outliers, [(sign * NET_AMOUNTS[0],), (sign * NET_AMOUNTS[-1],)])
    assert approx_line_value_fences(spark, data_dir).first().outlier_count == 2


def test_values_on_or_half_a_cent_inside_fences_are_not_outliers(spark):
    groups = {
        "within": "9.99 10.00 10.00 10.01 10.02",
        "on": "9.97 10.00 10.00 10.02 10.05",
    }
    rows = [
        (group, money(net))
        for group, amounts in groups.items()
        for net in amounts.split()
    ]
    stats = box_stats(
        spark.createDataFrame(rows, "g string, net decimal(38,2)"), "net", ["g"]
    )
    assert_rows_equal(stats.select("g", "outlier_count"), [("within", 0), ("on", 0)])
