"""Order line amount expressions. Each amount is null if any of its operands is null."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def gross_amount() -> Column:
    """Return the line amount before discount."""
    return col("quantity") * col("unit_price")


def net_amount() -> Column:
    """Return the line amount after discount. The discount is per line, not per unit."""
    return gross_amount() - col("discount_amount")


def cost_amount() -> Column:
    """Return the cost of goods sold for an order line already joined to its product."""
    return col("quantity") * col("cogs")
