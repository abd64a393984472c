"""Daily store ledger reports: coverage, totals, trend and seasonality. Duplicates count once."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.business import LEDGER_MEASURES
from tillcast.models.change_points import margin_periods
from tillcast.operators import ordering, sales, seasonality, timeseries
from tillcast.sources.catalog import Catalog

STORE_KEYS = ("store_id",)


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated ledger: one row per store and day, as time series operators require."""
    return Catalog(spark, data_dir).clustered("daily_ledger")


def decompose_store_revenue(ledger: DataFrame) -> DataFrame:
    """Decompose each store's weekly revenue into trend, annual seasonality and residual."""
    weekly = timeseries.resample_weekly(ledger, "sale_date", ["revenue"], STORE_KEYS)
    return seasonality.decompose_additive(
        weekly, "week_end", "revenue", keys=STORE_KEYS
    )


def ledger_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days per store. Duplicates are kept here because they can mask a gap."""
    raw_ledger = Catalog(spark, data_dir).clustered("daily_ledger", keep_copies=True)
    return timeseries.date_coverage(raw_ledger, "sale_date", STORE_KEYS)


def ledger_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three and last five days for each store."""
    boundary_rows = ordering.head_and_tail(
        clean_ledger(spark, data_dir), ["sale_date"], keys=STORE_KEYS
    )
    return boundary_rows.select(
        *STORE_KEYS, "side", "place", "sale_date", *LEDGER_MEASURES
    )


def weekly_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly revenue and cost, zero-filling weeks without ledger entries."""
    ledger = clean_ledger(spark, data_dir)
    return timeseries.resample_weekly(ledger, "sale_date", LEDGER_MEASURES, STORE_KEYS)


def weekly_revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's revenue, resampling weekly first to remove day-of-week effects."""
    return decompose_store_revenue(clean_ledger(spark, data_dir))


def company_weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose company-wide weekly revenue and cost into trend, annual seasonality and residual."""
    ledger = clean_ledger(spark, data_dir)
    amounts = ledger.unpivot("sale_date", LEDGER_MEASURES, "measure", "amount")
    weekly = timeseries.resample_weekly(amounts, "sale_date", ["amount"], ["measure"])
    return seasonality.decompose_additive(
        weekly, "week_end", "amount", keys=["measure"]
    )


def annual_totals_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's annual revenue and cost with their year-over-year change."""
    ledger = clean_ledger(spark, data_dir).fillna(0, list(LEDGER_MEASURES))
    annual = timeseries.annual_totals(ledger, "sale_date", LEDGER_MEASURES, STORE_KEYS)
    return timeseries.yoy_change(annual, LEDGER_MEASURES, STORE_KEYS)


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly profit and margin, flagging high-revenue, low-margin months."""
    return sales.profit_trend(clean_ledger(spark, data_dir), "sale_date", STORE_KEYS)


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month and weekday seasonal indexes relative to each store's mean daily revenue."""
    ledger = clean_ledger(spark, data_dir)
    return seasonality.seasonality_index(ledger, "sale_date", "revenue", STORE_KEYS)


def weekday_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's mean daily revenue by weekday and month."""
    ledger = clean_ledger(spark, data_dir)
    return seasonality.weekday_month_matrix(ledger, "sale_date", "revenue", STORE_KEYS)


def revenue_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue ACF and PACF at lags of 1 to 30 days, to select lag features."""
    ledger = clean_ledger(spark, data_dir)
    return seasonality.autocorrelation(ledger, "sale_date", "revenue", keys=STORE_KEYS)


def margin_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods between change points in each store's gross margin."""
    return margin_periods(
        Catalog(spark, data_dir).distinct("daily_ledger"), "sale_date", STORE_KEYS
    )
