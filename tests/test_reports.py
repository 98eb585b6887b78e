"""Tests for the profit and upside reports, using synthetic trades with hand-calculated expected values."""

import csv
import math
from datetime import date, datetime
from pathlib import Path

import pytest

from lotwise import NoExecutedOrdersError, Tariff
from lotwise.operators import profit, upside
from lotwise.operators.targets import VALUATION_COLUMNS
from lotwise.plans import reports
from lotwise.queries.profit_steps import sort_profit
from lotwise.queries.upside import sort_upside
from lotwise.schemas import TARGET_KEYS
from lotwise.sinks.delimited import write_csv
from lotwise.sinks.profit_text import describe_reports, find_report
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.rows import table, read_csv_lines

TRADES = [
    dict(zip(profit.REPORT_INPUT_COLUMNS, values, strict=True))
    for values in [
        ("TURN", "Buy", 100, 10.0, 39.0, "Filled", datetime(2025, 1, 1, 23)),
        ("TURN", "Sell", 100, 12.0, 46.8, "Filled", datetime(2025, 1, 3, 1)),
        ("PART", "Buy", 100, 10.0, 39.0, "Filled", datetime(2025, 2, 3, 9)),
        ("PART", "Buy", 50, 13.0, 25.35, "PartiallyFilled", datetime(2025, 2, 4, 9)),
        ("PART", "Sell", 60, 15.0, 35.1, "Filled", datetime(2025, 2, 13, 9)),
        ("LOSS", "Buy", 10, 10.0, 5.0, "Filled", datetime(2025, 3, 3, 9)),
        ("LOSS", "Sell", 10, 8.0, 5.0, "Filled", datetime(2025, 3, 4, 9)),
        ("HOLD", "Buy", 10, 8.15, 5.0, "Filled", datetime(2025, 4, 1, 9)),
        ("SKIP", "Buy", 0, 8.15, 5.0, "Pending", datetime(2025, 6, 2, 9)),
    ]
]
SHORT_SALE = {
    "instrument": "SHORT",
    "order_side": "Sell",
    "price": 20.0,
    "commission": 7.8,
}

REPORT_TEXT = """--- Profit Report ---

        Trade from 2025-01-01 23:00:00 UTC to 2025-04-01 09:00:00 UTC

        Commission: 200.25

        Tax: 50.03

        Net Profit: -815.28


instrument;net_profit;pct_change;total_commission;tax_amount;buy_quantity;sell_quantity;days_to_settle
HOLD;0.00;0.00;5.00;0.00;10;0;0
LOSS;-24.30;-28.57;10.00;-5.70;10;10;1
PART;-883.48;10.45;99.45;34.03;150;60;10
TURN;92.50;10.99;85.80;21.70;100;100;1
"""


def test_profit_of_open_losing_partially_sold_and_short_positions(spark):
    assert_same_rows(
        profit.profit_report(table(spark, "trade_orders", [*TRADES, SHORT_SALE])),
        [
            ("HOLD", 0.0, 0.0, 5.0, 0.0, 10, 0, 0),
            ("LOSS", -24.3, -28.57, 10.0, -5.7, 10, 10, 1),
            ("PART", -883.48, 10.45, 99.45, 34.03, 150, 60, 10),
            ("SHORT", math.nan, math.nan, 7.8, math.nan, 0, 10, 0),
            ("TURN", 92.5, 10.99, 85.8, 21.7, 100, 100, 1),
        ],
    )


def test_half_cent_rounding_does_not_depend_on_partitioning(spark):
    orders = table(
        spark,
        "trade_orders",
        [{"commission": 0.001 * (1 + n % 9)} for n in range(9 * 111)],
    )
    totals = {
        profit.profit_report(orders.repartition(count)).first().total_commission
        for count in (1, 3, 7)
    }
    assert totals == {round(4.995 * 100) / 100}


def test_profit_table_is_sorted_applies_tax_rate_and_overwrites_output(spark, out):
    reports.write_profit_table(table(spark, "trade_orders", [{"account_id": 99}]), out)
    orders = table(
        spark,
        "trade_orders",
        [{"account_id": 2, "instrument": None}, {"account_id": 2}, *TRADES[:2]],
    )
    reports.write_profit_table(orders, out, tariff=Tariff(tax_rate=0.5))
    assert read_csv_lines(f"{out}/profit_report") == [
        ";".join(["account_id", "instrument", *profit.REPORT_METRICS]),
        "1;TURN;57.1;10.99;85.8;57.1;100;100;1",
        "2;;0.0;0.0;5.0;0.0;10;0;0",
        "2;ALFA;0.0;0.0;5.0;0.0;10;0;0",
    ]


def test_summary_propagates_nan_within_account_and_lists_idle_accounts(spark, out):
    other_orders = [
        {**SHORT_SALE, "account_id": 2},
        {"account_id": 2},
        {"account_id": 3, "status": "Cancelled"},
    ]
    default_time = datetime(2025, 1, 15, 9)
    assert_same_rows(
        reports.write_portfolio_summary(
            table(spark, "trade_orders", TRADES + other_orders), out
        ),
        [
            (
                1,
                datetime(2025, 1, 1, 23),
                datetime(2025, 4, 1, 9),
                200.25,
                50.03,
                -815.28,
                4,
            ),
            (2, default_time, default_time, 12.8, math.nan, math.nan, 2),
        ],
    )
    assert read_csv_lines(f"{out}/idle_accounts") == ["account_id", "3"]


@pytest.mark.parametrize(
    "job", [reports.write_portfolio_summary, reports.write_account_reports]
)
def test_raises_and_writes_nothing_without_executed_orders(spark, out, job):
    with pytest.raises(NoExecutedOrdersError):
        job(table(spark, "trade_orders", TRADES[-1:]), out)
    assert not Path(out).exists()


@pytest.mark.parametrize("file_per_report", [False, True])
def test_text_reports_round_trip_by_account_and_overwrite_output(
    spark, out, file_per_report
):
    # A synthetic instrument name that spoofs the header of another account's report.
    spoofed_name = 'X\n### {"account_id":1}\n'
    reports.write_account_reports(
        table(spark, "trade_orders", [{"account_id": 99}]), out, file_per_report=True
    )
    orders = table(
        spark,
        "trade_orders",
        [*TRADES, {**SHORT_SALE, "account_id": -2, "instrument": spoofed_name}],
    )
    written = reports.write_account_reports(
        orders, out, file_per_report=file_per_report
    )

    assert find_report(spark, f"{out}/reports", "account_id", 1) == REPORT_TEXT
    assert find_report(spark, f"{out}/reports", "account_id", 99) is None
    assert_same_rows(
        describe_reports(written, "account_id").select(
            "account_id", "tax", "instruments"
        ),
        [(1, 50.03, "HOLD|LOSS|PART|TURN"), (-2, math.nan, spoofed_name)],
    )


def test_upside_handles_rounding_ties_expensive_shares_duplicate_quotes_and_missing_prices(
    spark,
):
    expected = [
        ("ALFA", 10.80, 8.974, 111.0, 95.0, 11.31),
        ("BETA", 10.01, 8.974, 111.0, 27.0, 3.17),
        ("TIE", 500.0, 400.0, 2.0, 105.0, 15.62),
        ("DEAR", 3000.0, 2500.0, 0.0, -8.0, -200.0),
        ("TWICE", 12.0, 10.0, 100.0, 93.0, 10.99),
        ("TWICE", 12.0, 11.0, 91.0, 8.0, 0.9),
        ("STALE", 10.0, None, None, None, None),
        ("ZERO", 10.0, 0.0, math.inf, math.nan, math.nan),
        ("BLANK", None, 0.0, math.inf, None, None),
    ]
    targets = [
        {"instrument": name, "upside": price}
        for name, price in dict(row[:2] for row in expected).items()
    ]
    quotes = [
        {"instrument": row[0], "closing_price": row[2]}
        for row in expected
        if row[2] is not None
    ]
    quotes.append({"instrument": "STALE", "quote_date": date(2025, 1, 14)})
    report = upside.upside_report(
        table(spark, "price_targets", targets), table(spark, "quotes", quotes)
    )
    assert_same_rows(
        report.select("instrument", "upside", *VALUATION_COLUMNS), expected
    )


def test_upside_report_is_sorted_and_applies_budget_and_tariff(spark, out):
    targets = table(
        spark, "price_targets", [{}, {"created_by": None}, {"instrument": None}]
    )
    written = reports.write_upside_report(
        targets, table(spark, "quotes", [{}]), out, 500, Tariff(0.01, 1, 0)
    )
    assert read_csv_lines(f"{out}/upside_report") == [
        ";".join(upside.REPORT_COLUMNS),
        ";;;12.0;;;desk;2025-01-10",
        "ALFA;89.0;17.62;12.0;10.0;50.0;;2025-01-10",
        "ALFA;89.0;17.62;12.0;10.0;50.0;desk;2025-01-10",
    ]
    assert len(collect_rows(written)) == 3


@pytest.mark.parametrize(
    ("query", "order"), [(sort_profit, ["instrument"]), (sort_upside, TARGET_KEYS)]
)
def test_report_is_globally_sorted_across_part_files(
    spark, configure, medium_dir, out, query, order
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_csv(query(spark, medium_dir), out)
    part_files = sorted(Path(out).glob("part-*"))
    sort_keys = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            sort_keys += [
                [row[name].encode() for name in order]
                for row in csv.DictReader(csv_file, delimiter=";")
            ]
    assert (
        len(part_files) >= 4
        and sort_keys == sorted(sort_keys)
        and sort_keys[0][0] == b""
    )
