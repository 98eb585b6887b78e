"""End-to-end tests for file-based batch jobs. All test files are synthetic; some are intentionally malformed."""

import os
from datetime import date
from pathlib import Path

import pytest

from lotwise import InvalidInputError
from lotwise.cli import main
from lotwise.operators.profit import REPORT_METRICS
from lotwise.plans import histories, ingest, reports
from lotwise.queries import profit_sql
from lotwise.schemas import QUOTE_NUMERIC_SCHEMA
from lotwise.sinks.delimited import read_csv, write_csv
from lotwise.sinks.profit_text import find_report
from lotwise.sources.csv_blocks import BLOCK_BYTES_SETTING
from lotwise.sources.exports import read_export_files
from lotwise.sources.tables import read_orders
from tests.support.comparison import assert_same_rows, collect_rows, run_sql
from tests.support.rows import (
    make_export,
    make_order_line,
    table,
    write_files,
    read_csv_lines,
)
from tests.support.workbooks import make_sheet_row, make_workbook

TRADES_EXPORT = make_export(
    make_order_line(quantity="100", filled_quantity="100"),
    make_order_line(
        side="S",
        quantity="100",
        filled_quantity="100",
        price_limit="12,00",
        order_date="17.01.2025 09:00:00",
    ),
)
EXPECTED_TRADE_METRICS = ("ALFA", 92.5, 10.99, 85.8, 21.7, 100, 100, 1)
TARGETS_CSV = "instrument;upside;created_by;created_at\nALFA;10.80;desk;2025-04-24\nABROAD;5;desk;2025-04-24\n"


@pytest.fixture
def exports(tmp_path):
    files = {
        "account_id=7/export_id=1 zażółć.csv": TRADES_EXPORT,
        "account_id=7/export_id=2.csv": make_export(make_order_line(status="Przyjęte")),
        "export_id=3,account_id=8.csv": make_export(
            make_order_line(), make_order_line(side="B")
        ),
        "export_id=4 100%.csv": b"",
    }
    return write_files(tmp_path / "exports", files)


@pytest.fixture
def workbooks(tmp_path):
    files = {
        "workbook_id=1.xls": make_workbook(
            make_sheet_row(quote_date="2025-10-16", closing_price=1.0), make_sheet_row()
        ),
        "workbook_id=2.xls": make_workbook(
            make_sheet_row(quote_date="2025-10-20"), make_sheet_row(volume="-")
        ),
    }
    return write_files(tmp_path / "workbooks", files)


def verdicts(spark, path, id_column):
    return read_csv(spark, path, {id_column: "bigint", "verdict": "string"})


def test_report_exports_writes_orders_and_reports_reproducible_from_orders(
    spark, exports, out
):
    write_files(
        Path(out),
        {
            "orders/part-stale.csv": "old",
            "reports/part-stale.txt": "old",
            "notes.txt": "mine",
        },
    )
    assert_same_rows(
        reports.report_exports(spark, exports, out), [(1, 7, *EXPECTED_TRADE_METRICS)]
    )

    assert (
        "1;7;4;ALFA;Stock;Limit;Buy;100;100;10.0;39.0;Filled;2025-01-15T09:00:00Z;PLN;MAIN"
        in read_csv_lines(f"{out}/orders")
    )
    assert_same_rows(
        verdicts(spark, f"{out}/refused_exports", "export_id"),
        [(3, "side"), (4, "header")],
    )
    assert_same_rows(
        read_csv(spark, f"{out}/idle_files", {"export_id": "bigint"}), [(2,)]
    )
    assert "Net Profit: 92.50" in find_report(spark, f"{out}/reports", "export_id", 1)
    assert not list(Path(out).rglob("part-stale*")) and Path(out, "notes.txt").exists()

    recomputed_df = reports.write_reports_per_file(
        spark, f"{out}/orders", f"{out}/again"
    )
    assert_same_rows(recomputed_df.drop("file_id"), [EXPECTED_TRADE_METRICS])


def test_report_from_ingested_orders_matches_trade_report_for_multiple_accounts(
    spark, tmp_path, out
):
    files = {
        f"export_id={n},account_id={n + 10}.csv": make_export(make_order_line())
        for n in (1, 2, 3)
    }
    files["export_id=4,account_id=11.csv"] = TRADES_EXPORT
    non_finite_lines = make_order_line(price_limit="inf"), make_order_line(
        instrument_symbol="", price_limit="nan"
    )
    files["export_id=5.csv"] = make_export(*non_finite_lines)
    files["export_id=6.csv"] = make_export(make_order_line(status="Anulowane"))
    expected = collect_rows(
        reports.report_exports(spark, write_files(tmp_path / "exports", files), out)
    )

    recomputed_df = reports.write_reports_per_portfolio(
        spark, f"{out}/orders", "export_id", f"{out}/later"
    )
    assert_same_rows(
        recomputed_df.select("export_id", "account_id", "instrument", *REPORT_METRICS),
        expected,
    )
    expected_text, actual_text = (
        find_report(spark, f"{path}/reports", "export_id", 4)
        for path in (out, f"{out}/later")
    )
    assert expected_text and expected_text == actual_text
    assert read_csv_lines(f"{out}/later/idle_portfolios") == ["export_id", "6"]

    assert (
        main(
            [
                "profit-report",
                f"{out}/orders",
                f"{out}/accounts",
                "--portfolio",
                "account_id",
            ]
        )
        == 0
    )
    assert ";110;100;" in find_report(
        spark, f"{out}/accounts/reports", "account_id", 11
    )


def test_hidden_unusually_named_and_unreadable_files_each_get_a_verdict(
    spark, tmp_path, out
):
    hidden_files = [
        "_a,export_id=1.csv",
        ".b,export_id=2.csv",
        "_c/export_id=3 12:30.csv",
    ]
    hadoop_files = ["_SUCCESS", ".export_id=9.csv.crc", "_temporary/0/export_id=8.csv"]
    input_dir = write_files(
        tmp_path / "in",
        dict.fromkeys([*hidden_files, *hadoop_files, "export_id=4.csv"], TRADES_EXPORT),
    )
    os.truncate(f"{input_dir}/export_id=4.csv", 3 << 30)
    os.mkfifo(f"{input_dir}/export_id=5.csv")

    assert ingest.ingest_orders(spark, input_dir, out).count() == 6
    assert_same_rows(
        verdicts(spark, f"{out}/accepted_exports", "export_id"),
        [(n, "accepted") for n in (1, 2, 3)],
    )
    assert_same_rows(
        verdicts(spark, f"{out}/refused_exports", "export_id"),
        [(4, "unreadable"), (5, "unreadable")],
    )
    for job in (ingest.ingest_quotes, ingest.ingest_target_files):
        with pytest.raises(InvalidInputError, match="verdict=unreadable"):
            job(spark, f"{input_dir}/export_id=5.csv", out, strict=True)


def test_bulk_report_from_single_large_file_matches_reference_sql(
    spark, configure, awkward_dir, tmp_path, out
):
    write_csv(
        read_orders(spark, awkward_dir).replace("", "empty").coalesce(1),
        str(tmp_path / "bulk"),
    )
    (part_file,) = (tmp_path / "bulk").glob("part-*")
    configure(BLOCK_BYTES_SETTING, 2000)
    report = reports.report_bulk_orders(spark, str(part_file), "account_id", out)
    expected = collect_rows(run_sql(awkward_dir, profit_sql.PROFIT_REPORT))
    assert_same_rows(report.drop("executed_orders").replace("empty", ""), expected)

    part_file.write_bytes(part_file.read_bytes() + b"cut;off")
    assert (
        main(["bulk-profit-report", str(part_file), "account_id", f"{out}/never"]) == 1
    )
    assert not Path(out, "never").exists()


def test_builds_upside_report_from_workbooks_and_target_files(
    spark, tmp_path, workbooks, out
):
    targets_dir = write_files(
        tmp_path / "targets",
        {"file_id=1.csv": TARGETS_CSV, "file_id=2.csv": b"\xff\xfe"},
    )
    report = reports.report_upside_from_files(spark, 1000, targets_dir, workbooks, out)

    assert_same_rows(
        report.select("file_id", "row_no", "workbook_id"), [(1, 1, 1), (1, 2, None)]
    )
    assert read_csv_lines(f"{out}/upside_report")[1:] == [
        "ABROAD;;;5.0;;;desk;2025-04-24",
        "ALFA;95.0;11.31;10.8;8.974;111.0;desk;2025-04-24",
    ]
    assert read_csv_lines(f"{out}/quotes") == [
        ";".join(["date", "instrument", *QUOTE_NUMERIC_SCHEMA]),
        "2025-10-16;ALFA;8.802;9.02;8.74;1.0;701712;2298;0",
        "2025-10-17;ALFA;8.802;9.02;8.74;8.974;701712;2298;0",
    ]
    assert_same_rows(
        verdicts(spark, f"{out}/refused_workbooks", "workbook_id"), [(2, "row")]
    )
    assert_same_rows(
        verdicts(spark, f"{out}/refused_targets", "file_id"), [(2, "encoding")]
    )

    assert (
        main(
            [
                "upside-report-from-csv",
                "1000",
                targets_dir,
                f"{out}/quotes",
                f"{out}/again",
            ]
        )
        == 0
    )
    assert read_csv_lines(f"{out}/again/upside_report") == read_csv_lines(
        f"{out}/upside_report"
    )

    quotes_df = ingest.ingest_quote_files(spark, f"{out}/quotes", out)
    assert_same_rows(
        quotes_df.select("quote_date"), [(date(2025, 10, 16),), (date(2025, 10, 17),)]
    )
    assert Path(out, "quotes_by_date", "quote_date=2025-10-17").is_dir()


def test_strict_loads_fail_before_writing(spark, exports, workbooks, out):
    with pytest.raises(
        InvalidInputError, match="export_id=3.*verdict=side, error_line=5"
    ):
        ingest.ingest_orders(spark, exports, out, strict=True)
    with pytest.raises(InvalidInputError, match="workbook_id=2.*error_column=volume"):
        ingest.ingest_quotes(spark, workbooks, out, strict=True)
    assert not Path(out).exists()


def test_empty_directory_returns_empty_dataframe(spark, tmp_path, out):
    (tmp_path / "nothing").mkdir()
    assert ingest.ingest_target_files(spark, str(tmp_path / "nothing"), out).isEmpty()


def test_duplicate_export_id_raises(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"a/export_id=1.csv": TRADES_EXPORT, "b/export_id=1.csv": TRADES_EXPORT},
    )
    with pytest.raises(InvalidInputError, match="same export_id"):
        read_export_files(spark, input_dir)


def test_archive_is_partitioned_by_month_and_idempotent(spark, out):
    rows = [
        {"instrument": ' a;"b"\r\n', "exchange": "\uffff"},
        {"price": 0.1 + 0.2, "currency": None},
    ]
    orders = table(spark, "trade_orders", rows)
    histories.archive_orders(orders, out)
    assert (
        sorted(histories.archive_orders(orders, out).drop("month").collect())
        == orders.drop("loaded_at").collect()
    )
    assert [
        path.name for path in Path(out, "order_archive").iterdir() if path.is_dir()
    ] == ["month=2025-01"]


def test_cli_processes_single_file(spark, tmp_path, out, capsys):
    write_files(tmp_path, {"my orders.Csv": TRADES_EXPORT, "broken.csv": b"no header"})
    assert main(["ingest-orders", str(tmp_path / "broken.csv"), out, "--strict"]) == 1
    assert "verdict=header" in capsys.readouterr().err

    assert (
        main(
            [
                "trade-report",
                str(tmp_path / "my orders.Csv"),
                out,
                "--tax-rate",
                "0",
                "--file-per-report",
            ]
        )
        == 0
    )
    (partition_dir,) = Path(out, "reports").glob("export_id=*")
    (accepted_row,) = read_csv(
        spark, f"{out}/accepted_exports", {"export_id": "bigint", "path": "string"}
    ).collect()
    assert (
        partition_dir.name == f"export_id={accepted_row.export_id}"
        and accepted_row.path.endswith("orders.Csv")
    )
    assert main(["show-report", out, *partition_dir.name.split("=")]) == 0
    assert "Net Profit: 114.20" in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, small_dir, out):
    assert main(["query", "profit_steps.portfolio_totals", small_dir, out]) == 0
    assert spark.read.parquet(f"{out}/portfolio_totals").count() == 1
    with pytest.raises(SystemExit):
        main(["query", "profit_steps.read_orders", small_dir, out])
