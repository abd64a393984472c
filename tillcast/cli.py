"""Command-line interface with a subcommand for each job and stream, plus one for named reports."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.business import HORIZON
from tillcast.functions.dates import Period
from tillcast.jobs import (
    analysis_run,
    baseline_forecast,
    cleaning,
    csv_ingest,
    customer_forecast,
    deep_forecast,
    demand_scoring,
    feature_table,
    incremental_sales,
    learned_forecasts,
    overview,
    sales_master,
    stockout_forecast,
    traffic,
)
from tillcast.reports import all_reports
from tillcast.session import build_session, single_machine_settings
from tillcast.sources.catalog import Catalog
from tillcast.sources.stored import StoredTable
from tillcast.streaming import (
    daily_sales,
    forecast_error,
    order_intake,
    overdue_alerts,
    shipment_rules,
    weekly_revenue,
)
from tillcast.streaming.runtime import StreamOptions


def run_report(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run a named report and write it to a table if an output path is given."""
    reports = all_reports()
    if name not in reports:
        raise SystemExit(
            f"There is no report {name!r}; the command 'list' shows them all"
        )
    report_df = reports[name](spark, data_dir)
    return StoredTable(spark, output).replace(report_df).read() if output else report_df


# CLI arguments come from each function's signature: required parameters become positional
# arguments and the rest become options.
COMMANDS: dict[str, Callable] = {
    "report": run_report,
    "overview": overview.describe_folder,
    "clean": cleaning.run_cleaning,
    "prune-columns": cleaning.prune_sparse_columns,
    "analyse": analysis_run.run_analysis,
    "sales-master": sales_master.build_sales_master,
    "load-traffic": traffic.load_traffic,
    "analyse-traffic": traffic.analyse_traffic,
    "load-csv": csv_ingest.load_csv,
    "merge-load": incremental_sales.merge_load,
    "backfill-loads": incremental_sales.backfill_by_year,
    "features": feature_table.build_feature_table,
    "submission": baseline_forecast.write_submission,
    "forecast-stores": baseline_forecast.write_store_forecasts,
    "forecast-boosted": learned_forecasts.write_boosted_forecast,
    "forecast-deep": deep_forecast.write_deep_forecast,
    "forecast-demand": stockout_forecast.write_stockout_forecast,
    "forecast-customers": customer_forecast.write_customer_forecast,
    "train-demand": demand_scoring.train_demand_model,
    "score-demand": demand_scoring.score_demand,
    "store-baseline": forecast_error.store_baseline,
    "stream-orders": order_intake.start_order_intake,
    "stream-daily-sales": daily_sales.start_daily_sales,
    "stream-weekly-revenue": weekly_revenue.start_weekly_revenue,
    "stream-shipment-rules": shipment_rules.start_shipment_rule_monitor,
    "stream-overdue-alerts": overdue_alerts.start_overdue_alerts,
    "stream-forecast-error": forecast_error.start_forecast_error_monitor,
}


def _get_docstring_summary(func: Callable) -> str:
    return " ".join(inspect.getdoc(func).split("\n\n")[0].split())


def _parse_period(text: str) -> Period:
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def _parse_period_or_file(text: str) -> Period | str:
    return text if text.endswith(".csv") else _parse_period(text)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is Period:
        parser.add_argument(
            option, type=_parse_period, default=parameter.default, metavar="FIRST..LAST"
        )
    elif parameter.annotation == Period | str:
        metavar = "FIRST..LAST|FILE.csv"
        parser.add_argument(
            option, type=_parse_period_or_file, default=HORIZON, metavar=metavar
        )
    elif parameter.annotation is StreamOptions:
        parser.add_argument(
            "--files-per-batch", type=int, default=StreamOptions.files_per_batch
        )
        parser.add_argument("--state-partitions", type=int)
        parser.add_argument(
            "--interval", help='keep running, for example every "5 minutes"'
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        bool_action = argparse.BooleanOptionalAction
        parser.add_argument(option, action=bool_action, default=parameter.default)
    else:
        parser.add_argument(
            option, type=parameter.annotation, default=parameter.default
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine, tuned for it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named reports.")
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(func), description=func.__doc__
        )
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    is_local = args.pop("local")
    if command == "list":
        for name, report in all_reports().items():
            print(f"{name}: {_get_docstring_summary(report)}")
        return
    if "interval" in args:
        option_names = ("files_per_batch", "state_partitions", "interval")
        args["options"] = StreamOptions(
            **{name: args.pop(name) for name in option_names}
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    if is_local:
        spark = build_session("local[*]", single_machine_settings(os.cpu_count() or 1))
    else:
        spark = build_session()
    if "data_dir" in args:
        catalog = Catalog(spark, args["data_dir"])
        catalog.require(catalog.names())
    result = COMMANDS[command](spark, **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
