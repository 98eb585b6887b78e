"""Jobs that write the profit and upside reports, from tables or directly from input files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lotwise.errors import NoExecutedOrdersError
from lotwise.operators import profit, upside
from lotwise.operators.fills import is_executed
from lotwise.plans.ingest import ingest_quotes, write_validation_results, write_orders
from lotwise.relational.joins import null_safe_join
from lotwise.sinks.delimited import write_and_read_csv, write_csv
from lotwise.sinks.profit_text import read_reports, write_reports
from lotwise.sources.csv_files import (
    ORDER_LAYOUT,
    QUOTE_LAYOUT,
    TARGET_LAYOUT,
    CsvLayout,
    load_csv_files,
    read_csv_files,
)
from lotwise.sources.exports import load_exports, read_export_files
from lotwise.sources.files import FileLoadResult
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff


def write_profit_table(
    orders: DataFrame,
    output_folder: str,
    by: Sequence[str] = profit.ACCOUNT_KEYS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Write and return the sorted CSV table `profit_report`, with one row per `by` group and instrument."""
    report = profit.sort_report(profit.profit_report(orders, by, tariff), by)
    return write_and_read_csv(report, f"{output_folder}/profit_report")


def write_portfolio_summary(
    orders: DataFrame, output_folder: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Write and return the CSV table `portfolio_summary`, with each account's trading period and totals.

    Accounts with no executed orders are listed in `idle_accounts`. If no account has any, the job fails before writing.
    """
    require_executed_orders(orders)
    totals = checkpoint(profit.compute_account_totals(orders, tariff))
    is_active = col("instruments") > 0
    write_csv(
        totals.filter(~is_active).select("account_id"), f"{output_folder}/idle_accounts"
    )
    return write_and_read_csv(
        totals.filter(is_active), f"{output_folder}/portfolio_summary"
    )


def write_account_reports(
    orders: DataFrame,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    file_per_report: bool = False,
) -> DataFrame:
    """Write each account's text report to `reports`, and return the `account_id` and `text` of each written report.

    If there are no executed orders, the job fails before writing.
    """
    require_executed_orders(orders)
    ledger = checkpoint(
        profit.build_instrument_ledger(orders, profit.ACCOUNT_KEYS, tariff)
    )
    write_reports(ledger, f"{output_folder}/reports", "account_id", file_per_report)
    return read_reports(orders.sparkSession, f"{output_folder}/reports", "account_id")


def report_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
    file_per_report: bool = False,
) -> DataFrame:
    """Ingest a folder of broker exports, write one profit report per export, and return the report rows.

    Writes `orders` and `refused_exports` as `ingest_orders` does, the text `reports`, and `idle_files`, which lists
    the accepted exports with no executed orders.
    """
    load_result = load_exports(read_export_files(spark, input_folder), tariff)
    write_orders(load_result, output_folder, strict)
    return _write_loaded_reports(
        load_result, ["export_id", "account_id"], output_folder, tariff, file_per_report
    )


def write_reports_per_file(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
    file_per_report: bool = False,
) -> DataFrame:
    """Write one profit report per normalised order file, and return the report rows.

    Writes the text `reports`, `refused_orders` and `idle_files`. Files written by `ingest_orders` contain multiple
    portfolios; use `write_reports_per_portfolio` for those.
    """
    load_result = load_csv_files(read_csv_files(spark, input_folder), ORDER_LAYOUT)
    write_validation_results(load_result, output_folder, "orders", strict)
    return _write_loaded_reports(
        load_result, ["file_id"], output_folder, tariff, file_per_report
    )


def write_reports_per_portfolio(
    spark: SparkSession,
    input_folder: str,
    portfolio: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
    file_per_report: bool = False,
) -> DataFrame:
    """Write one profit report per portfolio from normalised order files.

    `portfolio` names the integer column to group by, such as `export_id`. A file may contain multiple portfolios and a
    portfolio may span files. Writes the text `reports`, `refused_orders` and `idle_portfolios`. Returns the report
    rows with their `account_id`, if the files have one, and their portfolio's trading period and totals.
    """
    load_result = load_csv_files(
        read_csv_files(spark, input_folder), _build_portfolio_layout(portfolio)
    )
    write_validation_results(load_result, output_folder, "orders", strict)
    by = list(dict.fromkeys([portfolio, "account_id"]))
    side_totals = profit.aggregate_by_side(
        load_result.rows, [portfolio], *(F.max(name).alias(name) for name in by[1:])
    )
    ledger = checkpoint(profit.with_profit(side_totals, tariff))
    write_reports(ledger, f"{output_folder}/reports", portfolio, file_per_report)
    totals = checkpoint(
        profit.portfolio_totals(ledger, [portfolio]).drop("instruments")
    )
    idle_portfolios = null_safe_join(
        load_result.rows.select(portfolio).distinct(), totals, [portfolio], "left_anti"
    )
    write_csv(idle_portfolios, f"{output_folder}/idle_portfolios")
    return null_safe_join(profit.select_report_columns(ledger, by), totals, [portfolio])


def report_bulk_orders(
    spark: SparkSession,
    input_file: str,
    portfolio: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Write the sorted CSV table `profit_report` from a single CSV file containing the orders of all portfolios.

    The file is read in parallel and can be of any size. If it is unreadable or invalid, the job fails with the reason
    before writing.
    """
    load_result = load_csv_files(
        read_csv_files(spark, input_file), _build_portfolio_layout(portfolio)
    )
    load_result.require_all_accepted()
    side_totals = profit.aggregate_by_side(
        load_result.rows, [portfolio], count("*").alias("executed_orders")
    )
    ledger = profit.with_profit(side_totals, tariff)
    report = ledger.select(
        portfolio, "instrument", "executed_orders", *profit.REPORT_METRICS
    )
    return write_and_read_csv(
        profit.sort_report(report, [portfolio]), f"{output_folder}/profit_report"
    )


def write_upside_report(
    targets: DataFrame,
    quotes: DataFrame,
    output_folder: str,
    investment: float = upside.DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Value all targets at the latest day's quotes, then write and return the sorted CSV table `upside_report`."""
    report = upside.in_report_order(
        upside.upside_report(targets, quotes, investment, tariff)
    )
    return write_and_read_csv(report, f"{output_folder}/upside_report")


def report_upside_from_files(
    spark: SparkSession,
    investment: float,
    targets_folder: str,
    workbook_folder: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
) -> DataFrame:
    """Build the upside report from target CSV files and exchange workbooks, and return it with lineage columns.

    Writes `quotes` and `refused_workbooks` as `ingest_quotes` does, plus `refused_targets` and `upside_report`.
    """
    targets_result = load_csv_files(
        read_csv_files(spark, targets_folder), TARGET_LAYOUT
    )
    if strict:
        targets_result.require_all_accepted()
    quotes = ingest_quotes(spark, workbook_folder, output_folder, strict)
    write_validation_results(targets_result, output_folder, "targets")
    return _build_upside_report(
        targets_result.rows, quotes, ["workbook_id"], output_folder, investment, tariff
    )


def report_upside_from_csv(
    spark: SparkSession,
    investment: float,
    targets_folder: str,
    quotes_folder: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
) -> DataFrame:
    """Build the upside report from target and normalised quote CSV files, and return it with lineage columns.

    Writes `refused_targets`, `refused_quotes` and `upside_report`.
    """
    load_results = {
        "targets": load_csv_files(read_csv_files(spark, targets_folder), TARGET_LAYOUT),
        "quotes": load_csv_files(read_csv_files(spark, quotes_folder), QUOTE_LAYOUT),
    }
    if strict:
        load_results["quotes"].require_all_accepted()
    for kind, load_result in load_results.items():
        write_validation_results(load_result, output_folder, kind, strict)
    lineage_aliases = {"file_id": "quote_file_id", "row_no": "quote_row_no"}
    quotes = load_results["quotes"].rows.withColumnsRenamed(lineage_aliases)
    return _build_upside_report(
        load_results["targets"].rows,
        quotes,
        list(lineage_aliases.values()),
        output_folder,
        investment,
        tariff,
    )


def require_executed_orders(orders: DataFrame) -> None:
    """Raise `NoExecutedOrdersError` if there are no executed orders. The scan stops at the first match."""
    if orders.filter(is_executed()).isEmpty():
        raise NoExecutedOrdersError(
            "No order is executed, so there is no trading period to report on"
        )


def _build_upside_report(
    targets: DataFrame,
    quotes: DataFrame,
    lineage_columns: Sequence[str],
    output_folder: str,
    investment: float,
    tariff: Tariff,
) -> DataFrame:
    priced_targets = upside.join_targets_to_quotes(
        targets, upside.filter_latest_day(quotes), *lineage_columns
    )
    projections = upside.with_projected_profit(priced_targets, investment, tariff)
    write_csv(
        upside.in_report_order(projections.select(*upside.REPORT_COLUMNS)),
        f"{output_folder}/upside_report",
    )
    return projections.select(
        "file_id", "row_no", *lineage_columns, *upside.REPORT_COLUMNS
    )


def _build_portfolio_layout(portfolio: str) -> CsvLayout:
    """Build the order CSV layout, allowing NaN and infinity because files written by this library may contain them."""
    columns = {"account_id": "bigint", portfolio: "bigint", **ORDER_LAYOUT.columns}
    return CsvLayout(columns, optional={"account_id"} - {portfolio}, finite_only=False)


def _write_loaded_reports(
    load_result: FileLoadResult,
    by: Sequence[str],
    output_folder: str,
    tariff: Tariff,
    file_per_report: bool,
) -> DataFrame:
    ledger = checkpoint(profit.build_instrument_ledger(load_result.rows, by, tariff))
    write_reports(
        ledger, f"{output_folder}/reports", load_result.id_column, file_per_report
    )
    idle_files = load_result.accepted.select(*by, "path").join(
        ledger.select(load_result.id_column).distinct(),
        load_result.id_column,
        "left_anti",
    )
    write_csv(idle_files, f"{output_folder}/idle_files")
    return profit.select_report_columns(ledger, by)
