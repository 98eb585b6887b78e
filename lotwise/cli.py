"""Run the jobs from the command line or with spark-submit."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwise.errors import InvalidInputError, NoExecutedOrdersError
from lotwise.plans import ingest, reports
from lotwise.session import build_session
from lotwise.sinks.profit_text import find_report
from lotwise.sources.tables import read_orders
from lotwise.storage.tables import replace_table
from lotwise.tariff import STANDARD_TARIFF, Tariff


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = f"lotwise.queries.{name}".rpartition(".")
    try:
        query = getattr(importlib.import_module(module_name), function_name, None)
    except ModuleNotFoundError:
        query = None
    if not inspect.isfunction(query) or query.__module__ != module_name:
        raise argparse.ArgumentTypeError(f"lotwise.queries has no query {name}")
    return query


_ARGUMENTS = {
    "query": {
        "type": _find_query,
        "help": "a module and function of lotwise.queries, like lots.fifo_lot_matching",
    },
    "input_folder": {"help": "a file, or a folder of files"},
    "input_file": {"help": "one CSV file of any size"},
    "portfolio": {
        "help": "the whole-number column that tells portfolios apart, like account_id"
    },
    "--portfolio": {
        "help": "report per value of this whole-number column, like export_id, instead of per file"
    },
    "output_folder": {"help": "where the job keeps its results, each in a subfolder"},
    "data_dir": {"help": "the folder of the stored Parquet tables"},
    "investment": {"type": float, "help": "the sum invested in each target"},
    "targets_folder": {"help": "CSV files of price targets"},
    "workbook_folder": {"help": "the exchange's .xls workbooks"},
    "quotes_folder": {"help": "CSV files of normalised quotes"},
    "key": {
        "help": "what the reports were written for, like account_id, export_id or file_id"
    },
    "value": {"type": int, "help": "the number of the account, export or file"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a refused file, before anything is written",
    },
    "--file-per-report": {
        "action": "store_true",
        "help": "give every report its own file instead of a volume",
    },
    "--commission-rate": {"type": float, "default": STANDARD_TARIFF.commission_rate},
    "--minimum-commission": {
        "type": float,
        "default": STANDARD_TARIFF.minimum_commission,
    },
    "--tax-rate": {"type": float, "default": STANDARD_TARIFF.tax_rate},
}

_FOLDER_ARGS = ("input_folder", "output_folder", "--strict")
_COMMISSION_ARGS = ("--commission-rate", "--minimum-commission")
_REPORT_ARGS = ("--tax-rate", "--file-per-report")


def _report_accounts(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    tariff: Tariff,
    file_per_report: bool,
) -> None:
    """Write the profit table, summary and text reports for all accounts in the orders table."""
    orders = read_orders(spark, data_dir)
    reports.write_account_reports(orders, output_folder, tariff, file_per_report)
    reports.write_portfolio_summary(orders, output_folder, tariff)
    reports.write_profit_table(orders, output_folder, tariff=tariff)


def _report_order_files(
    spark: SparkSession, portfolio: str | None, **arguments
) -> None:
    """Write one profit report per file of normalised orders, or per portfolio.

    For files written by ingest-orders, pass --portfolio export_id or --portfolio account_id.
    """
    if portfolio is None:
        reports.write_reports_per_file(spark, **arguments)
    else:
        reports.write_reports_per_portfolio(spark, portfolio=portfolio, **arguments)


def _show_report(spark: SparkSession, output_folder: str, key: str, value: int) -> None:
    """Print a previously written text report."""
    text = find_report(spark, f"{output_folder}/reports", key, value)
    if text is None:
        raise InvalidInputError(
            f"There is no report for {key} {value} in {output_folder}"
        )
    print(text, end="")


def _run_query(
    spark: SparkSession, query: Callable, data_dir: str, output_folder: str
) -> None:
    """Run a predefined query on the stored tables and write the result to a Parquet table named after the query."""
    replace_table(query(spark, data_dir), f"{output_folder}/{query.__name__}")


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "trade-report": (
        reports.report_exports,
        (*_FOLDER_ARGS, *_COMMISSION_ARGS, *_REPORT_ARGS),
    ),
    "upside-report": (
        reports.report_upside_from_files,
        (
            "investment",
            "targets_folder",
            "workbook_folder",
            "output_folder",
            "--strict",
            *_COMMISSION_ARGS,
            "--tax-rate",
        ),
    ),
    "upside-report-from-csv": (
        reports.report_upside_from_csv,
        (
            "investment",
            "targets_folder",
            "quotes_folder",
            "output_folder",
            "--strict",
            *_COMMISSION_ARGS,
            "--tax-rate",
        ),
    ),
    "profit-report": (
        _report_order_files,
        (*_FOLDER_ARGS, "--portfolio", *_REPORT_ARGS),
    ),
    "bulk-profit-report": (
        reports.report_bulk_orders,
        ("input_file", "portfolio", "output_folder", "--tax-rate"),
    ),
    "account-reports": (_report_accounts, ("data_dir", "output_folder", *_REPORT_ARGS)),
    "show-report": (_show_report, ("output_folder", "key", "value")),
    "ingest-orders": (ingest.ingest_orders, (*_FOLDER_ARGS, *_COMMISSION_ARGS)),
    "ingest-quotes": (ingest.ingest_quotes, _FOLDER_ARGS),
    "ingest-target-files": (ingest.ingest_target_files, _FOLDER_ARGS),
    "ingest-quote-files": (ingest.ingest_quote_files, _FOLDER_ARGS),
    "query": (_run_query, ("query", "data_dir", "output_folder")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input was rejected."""
    arguments = vars(_build_parser().parse_args(argv))
    job, _ = _COMMANDS[arguments.pop("command")]
    tariff_args = {
        name: arguments.pop(name) for name in vars(STANDARD_TARIFF) if name in arguments
    }
    if tariff_args:
        arguments["tariff"] = Tariff(**tariff_args)
    try:
        job(build_session(), **arguments)
    except (InvalidInputError, NoExecutedOrdersError) as error:
        print(f"lotwise: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
