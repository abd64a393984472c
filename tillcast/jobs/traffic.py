"""Ingest web traffic files, quarantine invalid lines, and correlate valid traffic with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.functions.csv_text import DATE, FLOAT, INTEGER, TEXT
from tillcast.operators import csv_lines, traffic
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path, materialize, staged
from tillcast.sources.stored import StoredTable

TRAFFIC_COLUMNS = {
    "visit_date": DATE,
    "traffic_source": TEXT,
    "sessions": INTEGER,
    "visitors": INTEGER,
    "page_views": INTEGER,
    "bounce_rate": FLOAT,
    "avg_seconds": FLOAT,
}
MAX_LAG_DAYS = 14


def load_traffic(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write parsed valid lines to ``traffic`` and raw invalid lines to ``traffic_quarantine``.

    Returns the union of both tables with each line's status.
    """
    raw_lines = Catalog(spark, data_dir).raw("traffic_csv_lines")
    parsed = csv_lines.parse_lines(raw_lines, TRAFFIC_COLUMNS)
    is_valid = col("status") == csv_lines.OK
    traffic_table = StoredTable(spark, child(output_dir, "traffic"))
    traffic_table.replace(parsed.filter(is_valid).drop("line", "status"))
    quarantine_table = StoredTable(spark, child(output_dir, "traffic_quarantine"))
    quarantine_table.replace(parsed.filter(~is_valid).drop(*TRAFFIC_COLUMNS))
    return (
        traffic_table.read()
        .withColumn("status", lit(csv_lines.OK))
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .select("file_name", "line_no", "status", *TRAFFIC_COLUMNS)
    )


def traffic_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every traffic line with its parsed values or the reason it was quarantined."""
    return load_traffic(spark, data_dir, new_scratch_path(spark, "traffic"))


def analyse_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Join valid traffic to orders and compute lagged correlations between sessions and sales.

    Writes the tables ``traffic_days``, with daily sessions, orders and net sales, and
    ``traffic_leads``, with one row per source and lag. Returns the latter.
    """
    catalog = Catalog(spark, data_dir)
    parsed = csv_lines.parse_lines(catalog.raw("traffic_csv_lines"), TRAFFIC_COLUMNS)
    # Invalid lines parse to all nulls. Stage the result so filters don't reparse a line per field.
    visits = staged(parsed.select("file_name", *TRAFFIC_COLUMNS))
    sessions = materialize(traffic.daily_sessions(visits))
    order_totals = traffic.daily_order_totals(*catalog.lines_and_orders())
    daily_metrics = traffic.join_traffic_and_sales(sessions, order_totals)
    StoredTable(spark, child(output_dir, "traffic_days")).replace(daily_metrics)
    correlations = traffic.lagged_traffic_correlation(
        sessions, order_totals, range(max_lag_days + 1)
    )
    return (
        StoredTable(spark, child(output_dir, "traffic_leads"))
        .replace(correlations)
        .read()
    )


def traffic_sales_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each traffic source's sessions with net sales 0 to 14 days later."""
    return analyse_traffic(spark, data_dir, new_scratch_path(spark, "traffic-analysis"))
