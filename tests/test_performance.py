"""Tests for portfolio value, return and risk over time, including shuffles and independence from partitioning.

All orders and quotes are synthetic.
"""

import re
from datetime import date, datetime, time, timedelta

import pytest

from lotwise.operators import paths
from lotwise.operators.performance import (
    daily_portfolio_value,
    portfolio_value_at_risk,
    time_weighted_return,
)
from lotwise.queries import portfolios, portfolios_sql
from tests.support.comparison import assert_same_rows, assert_same_table, run_sql
from tests.support.rows import table

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
METRIC_FUNCTIONS = [
    daily_portfolio_value,
    time_weighted_return,
    portfolio_value_at_risk,
]


def order(day_offset, **fields):
    return {
        "submission_time": datetime.combine(JANUARY + timedelta(day_offset), time(9)),
        "commission": 0.0,
        **fields,
    }


def make_quote(day_offset, price, **fields):
    return {
        "quote_date": JANUARY + timedelta(day_offset),
        "closing_price": price,
        **fields,
    }


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_plan_text


@pytest.mark.parametrize("measure", METRIC_FUNCTIONS)
def test_metrics_match_sql_across_partitions_with_nulls_duplicates_and_skew(
    spark, awkward_dir, monkeypatch, measure
):
    monkeypatch.setattr(paths, "_BLOCKS_PER_TASK", 40)
    name = measure.__name__
    expected = run_sql(awkward_dir, getattr(portfolios_sql, name.upper()))
    assert_same_table(getattr(portfolios, name)(spark, awkward_dir), expected)


@pytest.mark.parametrize("measure", METRIC_FUNCTIONS)
def test_empty_orders_or_quotes_return_no_rows(spark, measure):
    for orders, quotes in (([], [{}]), ([{}], [])):
        assert_same_rows(
            measure(
                table(spark, "trade_orders", orders), table(spark, "quotes", quotes)
            ),
            [],
        )


def test_time_weighted_return_has_no_shuffle_after_price_join(spark, plan):
    plan_text = plan(
        time_weighted_return(
            table(spark, "trade_orders", [{}]), table(spark, "quotes", [{}])
        )
    )
    assert "Exchange" not in plan_text[: plan_text.index("LeftOuter")]


def test_time_weighted_return_includes_cash_flows_on_days_ending_without_holdings(
    spark,
):
    orders = [
        # The position is closed on the first day of a month, so all invested capital carries over from the prior month.
        order(0),
        order(31, order_side="Sell", price=12.0),
        # Intraday round trip with a duplicated buy record.
        *[order(40, account_id=2, row_id=77)] * 2,
        order(40, account_id=2, order_side="Sell", filled_quantity=20, price=11.0),
        order(40, account_id=2, instrument=None),
    ]
    quotes = [
        make_quote(0, 10.0),
        make_quote(50, 10.0),
        make_quote(60, 10.0, instrument=None),
    ]
    returns = time_weighted_return(
        table(spark, "trade_orders", orders), table(spark, "quotes", quotes)
    )
    assert_same_rows(
        returns, [(1, JANUARY, 31, 1.0), (1, FEBRUARY, 1, 1.2), (2, FEBRUARY, 1, 1.1)]
    )


def test_time_weighted_return_counts_calendar_days_up_to_last_close(spark):
    closes = {
        date(2023, 12, 30): 10.0,
        date(2024, 2, 29): 20.0,
        date(2024, 3, 1): 30.0,
        date(2024, 5, 2): 15.0,
    }
    quotes = table(
        spark,
        "quotes",
        [{"quote_date": day, "closing_price": price} for day, price in closes.items()],
    )
    orders = table(
        spark, "trade_orders", [order(0, submission_time=datetime(2023, 12, 30))]
    )
    months_2024 = [(1, 31, 1.0), (2, 29, 2.0), (3, 31, 1.5), (4, 30, 1.0), (5, 2, 0.5)]
    expected = [
        (1, date(2024, month, 1), days, growth) for month, days, growth in months_2024
    ]
    assert_same_rows(
        time_weighted_return(orders, quotes),
        [(1, date(2023, 12, 1), 2, 1.0), *expected],
    )


def test_daily_trades_and_running_holdings_share_one_shuffle(spark, plan, monkeypatch):
    monkeypatch.setattr(paths, "checkpoint", lambda df: df)
    plan_text = plan(
        daily_portfolio_value(
            table(spark, "trade_orders", [{}]), table(spark, "quotes", [{}])
        )
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\((account_id.*), \d+\)", plan_text)
    ) == {"account_id, instrument"}


def test_daily_value_handles_duplicate_fills_corrected_closes_and_unpriced_positions(
    spark,
):
    orders = [
        *[order(0, row_id=77)] * 2,
        order(0, instrument=None),
        order(1, instrument="ABROAD"),
    ]
    orders += [order(0, account_id=None, submission_time=None)]
    quotes = [
        make_quote(0, 99.0),
        *[make_quote(0, 2.0, quote_id=77)] * 2,
        make_quote(2, 3.0),
        make_quote(2, None),
    ]
    quotes += [make_quote(3, 5.0, instrument=None), make_quote(3, 5.0, quote_date=None)]
    jan_3 = JANUARY + timedelta(2)
    assert_same_rows(
        daily_portfolio_value(
            table(spark, "trade_orders", orders), table(spark, "quotes", quotes)
        ),
        [
            (1, JANUARY, 1, 0, 40.0),
            (1, jan_3, 2, 1, 60.0),
            (None, JANUARY, 1, 0, 20.0),
            (None, jan_3, 1, 0, 30.0),
        ],
    )


def test_value_at_risk_selects_worst_losses_before_shuffle(spark, plan):
    quotes = table(spark, "quotes", [make_quote(0, 10.0), make_quote(1, 9.0)])
    plan_text = plan(
        portfolio_value_at_risk(table(spark, "trade_orders", [{}]), quotes)
    )
    partial_sum_stage = plan_text[: plan_text.index("partial_sum(if")].rpartition(
        "Exchange"
    )[2]
    assert "functions=[collect_list(losses" in partial_sum_stage


def test_value_at_risk_counts_tied_losses_separately_within_and_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(paths, "_BLOCKS_PER_TASK", 1)
    dips = {
        "ALFA": {3: 4.0, 5: 4.0, 7: 4.0, 9: 6.0, 95: 7.0},
        "BETA": {3: 4.0, 40: 4.0, 70: 4.0, 75: 6.0, 95: 7.0},
    }
    quotes = [
        make_quote(day, lows.get(day, 8.0), instrument=name)
        for name, lows in dips.items()
        for day in range(101)
    ]
    orders = [
        order(0),
        order(0, instrument=None),
        *[order(0, account_id=2, instrument="BETA", row_id=77)] * 2,
    ]
    orders += [order(0, account_id=None)]
    risk = portfolio_value_at_risk(
        table(spark, "trade_orders", orders), table(spark, "quotes", quotes)
    )
    assert_same_rows(
        risk, [(1, 80.0, 10.0, 30.0), (2, 160.0, 20.0, 60.0), (None, 80.0, None, None)]
    )
