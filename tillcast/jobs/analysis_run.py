"""Restartable pipeline that builds all cleaning, validation and sales outputs from raw tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tillcast.concurrency import map_concurrently
from tillcast.functions.dates import MONTH
from tillcast.functions.numbers import money_total, total
from tillcast.jobs.cleaning import clean_tables, get_cleaned_table
from tillcast.operators import campaigns, rules, sales, star
from tillcast.operators.reshape import labelled_union
from tillcast.plans.ledger import decompose_store_revenue
from tillcast.plans.pricing import flag_price_outliers
from tillcast.plans.promotions import overlay_campaigns
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child, list_files
from tillcast.sources.schemas import BUSINESS_TABLES
from tillcast.sources.scratch import new_scratch_path, materialize
from tillcast.sources.stored import StoredTable

log = logging.getLogger(__name__)

_MASTER_STAGE = "sales_master_build"


@dataclass(frozen=True)
class RunContext:
    """Input and output locations for a run. ``run_id`` changes whenever an input file changes."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    run_id: str

    def output(self, stage_name: str) -> StoredTable:
        """Return the output table of a stage."""
        return StoredTable(self.spark, child(self.output_dir, stage_name))

    def cleaned(self, table_name: str) -> DataFrame:
        """Read a table written by the cleaning stage."""
        return get_cleaned_table(self.spark, self.output_dir, table_name).read()

    @cached_property
    def master_totals(self) -> DataFrame:
        """The stored sales master's ``line_count`` and sales by month, region and category.

        Materialized so that the control total and both monthly reports share a single scan. Null
        grouping keys are retained, and ``order_date`` holds the month-end date.
        """
        month_end = MONTH.label(col("order_date")).alias("order_date")
        grouped = (
            self.output(_MASTER_STAGE).read().groupBy(month_end, "region", "category")
        )
        agg_exprs = count("*").alias("line_count"), F.sum("sales_amount").alias(
            "sales_amount"
        )
        return materialize(grouped.agg(*agg_exprs))


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: how to compute its output and which column to sum as its control total."""

    name: str
    compute: Callable[[RunContext], DataFrame]
    control_column: str
    date_column: str | None = None


def _clean(run: RunContext) -> DataFrame:
    return clean_tables(run.spark, run.data_dir, run.output_dir, run.run_id)


def _review_prices(run: RunContext) -> DataFrame:
    return flag_price_outliers(run.cleaned("products"))


def _audit_rules(run: RunContext) -> DataFrame:
    tables = map(run.cleaned, ("products", "order_items", "shipments", "shop_orders"))
    return rules.audit_rules(*tables)


def _decompose(run: RunContext) -> DataFrame:
    return decompose_store_revenue(run.cleaned("daily_ledger"))


def _build_sales_master(run: RunContext) -> DataFrame:
    tables = map(run.cleaned, ("order_items", "products", "shop_orders", "zip_areas"))
    return star.sales_master(*tables)


def _overlay_campaigns(run: RunContext) -> DataFrame:
    campaigns_df = campaigns.clean_campaigns(run.cleaned("promotions"))
    return overlay_campaigns(run.cleaned("daily_ledger"), campaigns_df)


def _make_monthly_sales_builder(dimension: str) -> Callable[[RunContext], DataFrame]:
    return lambda run: sales.monthly_sales(run.master_totals, dimension)


# Stages within a phase run concurrently and may depend on the outputs of earlier phases.
PHASES = (
    (Stage("data_cleaning_job", _clean, "rows_out"),),
    (
        Stage("price_outlier_review", _review_prices, "price"),
        Stage("business_rule_audit", _audit_rules, "violations"),
        Stage("weekly_revenue_decomposition", _decompose, "observed"),
        Stage(
            _MASTER_STAGE, _build_sales_master, "sales_amount", date_column="order_date"
        ),
        Stage("promo_revenue_overlay", _overlay_campaigns, "revenue"),
    ),
    (
        Stage(
            "monthly_sales_by_region",
            _make_monthly_sales_builder("region"),
            "net_sales",
        ),
        Stage(
            "monthly_sales_by_category",
            _make_monthly_sales_builder("category"),
            "net_sales",
        ),
    ),
)


def _fingerprint_inputs(catalog: Catalog) -> str:
    files_df = list_files(catalog.spark, *map(catalog.path, BUSINESS_TABLES))
    return files_df.agg(F.hex(bit_xor(xxhash64(*files_df.columns)))).first()[0]


def _compute_stage_metrics(run: RunContext, stage: Stage) -> DataFrame:
    if stage.name == _MASTER_STAGE:
        output_df = run.master_totals
        row_count = total("line_count")
    else:
        output_df = run.output(stage.name).read()
        row_count = count("*")
    control_total = money_total(stage.control_column)
    return output_df.agg(
        row_count.alias("row_count"), control_total.alias("control_total")
    )


def _finish(run: RunContext, stage: Stage) -> DataFrame:
    """Write the stage's output unless it already exists for this run, and return its metrics."""
    table = run.output(stage.name)
    if table.notes().get("run_id") == run.run_id:
        log.info("Skipping %s, which is finished", stage.name)
    else:
        table.replace(
            stage.compute(run), stage.date_column, notes={"run_id": run.run_id}
        )
        log.info("Finished %s", stage.name)
    return _compute_stage_metrics(run, stage)


def run_analysis(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write all outputs to ``output_dir`` and return the row count and control total of each.

    Each output is committed atomically with its completion marker. A rerun on the same inputs
    therefore skips completed stages, while any input change triggers a full recompute.
    """
    catalog = Catalog(spark, data_dir)
    catalog.require()
    run = RunContext(spark, data_dir, output_dir, _fingerprint_inputs(catalog))
    metrics = {}
    for phase in PHASES:
        metrics |= map_concurrently(spark, lambda stage: _finish(run, stage), phase)
    return labelled_union(
        {stage.name: df for stage, df in metrics.items()}, "output_name"
    )


def quality_and_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and analyse the data; return each output's row count and control total."""
    return run_analysis(spark, data_dir, new_scratch_path(spark, "analysis"))
