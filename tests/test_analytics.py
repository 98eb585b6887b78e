"""Analytics tests that check results against brute-force implementations or documented error bounds."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, make_date, when

from lotwise.operators import activity, lots
from lotwise.operators.correlations import correlated_instruments
from lotwise.operators.peers import find_similar_portfolios
from lotwise.operators.performance import (
    compute_money_weighted_return,
    portfolio_value_at_risk,
)
from lotwise.plans.histories import write_trader_sketches
from lotwise.queries import (
    lots_sql,
    portfolios,
    portfolios_sql,
    similarity,
    similarity_sql,
)
from lotwise.queries.common_sql import CLOSES_CTE, MARKET_TIME_EXPR, TARGETS_CTE
from lotwise.queries.lots import tax_loss_harvest
from lotwise.queries.targets import upside_paper_trading
from lotwise.sources.tables import read_orders
from tests.support import by_hand
from tests.support.comparison import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
)
from tests.support.rows import table


def test_fifo_lot_matching_agrees_with_reference(spark, awkward_dir):
    expected = by_hand.fifo_matches(
        pq.read_table(f"{awkward_dir}/trade_orders.parquet").to_pylist()
    )
    assert_same_rows(lots.fifo_lot_matching(read_orders(spark, awkward_dir)), expected)


def test_average_cost_is_numerically_stable_over_repeated_partial_sales(spark):
    orders = [{"filled_quantity": 1, "commission": 0.0}]
    position = 1
    avg_cost = 10.0
    for i in range(2000):
        price = 5.0 + i % 7
        orders += [
            {"filled_quantity": 999, "price": price},
            {"order_side": "Sell", "filled_quantity": 999},
        ]
        avg_cost = (position * avg_cost + 999 * price + 5) / (position + 999)
    last_row = (
        lots.running_average_cost(table(spark, "trade_orders", orders))
        .orderBy(desc("row_id"))
        .first()
    )
    assert (last_row.held_quantity, last_row.average_cost) == (
        1,
        pytest.approx(avg_cost, rel=1e-12),
    )


def test_money_weighted_return_solves_cash_flow_equation(spark, awkward_dir):
    daily_rows = defaultdict(list)
    for account, *daily_row in sorted(
        collect_rows(run_sql(awkward_dir, portfolios_sql.ACCOUNT_DAYS))
    ):
        daily_rows[account].append(daily_row)

    def net_future_value(account, growth):
        last_day, end_value = daily_rows[account][-1][:2]
        return end_value + sum(
            (outflow - inflow) * growth ** (last_day - day).days
            for day, _, inflow, outflow in daily_rows[account]
        )

    results = portfolios.money_weighted_return(spark, awkward_dir).collect()
    assert sorted(row.account_id for row in results) == sorted(daily_rows)
    assert any(row.solved for row in results)
    for account, paid_in, paid_out, end_value, solved, growth in results:
        _, values, inflows, outflows = zip(*daily_rows[account], strict=True)
        assert (paid_in, paid_out, end_value) == pytest.approx(
            (sum(inflows), sum(outflows), values[-1])
        )
        assert (
            solved
            == (net_future_value(account, 0.9) * net_future_value(account, 1.1) < 0)
            == (growth is not None)
        )
        assert (
            not solved
            or net_future_value(account, growth - 1e-9)
            * net_future_value(account, growth + 1e-9)
            <= 0
        )


def test_thirty_year_holding_does_not_overflow_and_same_day_trade_is_unsolved(spark):
    start, end = date(1995, 1, 2), date(2025, 1, 15)
    quotes = table(
        spark,
        "quotes",
        [{"quote_date": start}, {"quote_date": end, "closing_price": 42.0}],
    )
    orders = table(
        spark,
        "trade_orders",
        [{"submission_time": datetime(1995, 1, 2)}, {"account_id": 2}],
    )
    long_term, same_day = sorted(
        compute_money_weighted_return(orders, quotes).collect()
    )
    assert long_term.daily_growth == pytest.approx(
        4 ** (1 / (end - start).days), abs=1e-9
    )
    assert (same_day.solved, same_day.daily_growth) == (False, None)


def test_value_at_risk_is_null_without_return_history(spark):
    risk_df = portfolio_value_at_risk(
        table(spark, "trade_orders", [{}]), table(spark, "quotes", [{}])
    )
    assert_same_rows(risk_df, [(1, 100.0, None, None)])


@pytest.fixture
def crowd(spark):
    """Skewed orders: 90,000 fills of one instrument by 50,000 accounts over three months, plus one fill of another."""
    row_id = col("id")
    return spark.range(90_001, numPartitions=5).select(
        (row_id % 50_000).alias("account_id"),
        when(row_id < 90_000, "HOT").otherwise("LONE").alias("instrument"),
        lit("Buy").alias("order_side"),
        lit("Filled").alias("status"),
        lit(1).alias("filled_quantity"),
        (row_id * 7919 % 90_000 + 1.0).alias("price"),
        make_date(lit(2025), floor(row_id / 30_000) + 1, lit(9))
        .cast("timestamp_ntz")
        .alias("submission_time"),
    )


def test_trader_sketches_estimate_distinct_accounts_across_months(crowd, out):
    sketches = write_trader_sketches(crowd, out)
    estimates = {
        (row[0], row[1]): row[2:]
        for row in collect_rows(activity.estimate_traders_by_period(sketches))
    }
    assert estimates == {
        **{
            ("HOT", f"2025-0{month}"): (30_000, pytest.approx(30_000, rel=0.03))
            for month in (1, 2, 3)
        },
        ("HOT", "all"): (90_000, pytest.approx(50_000, rel=0.03)),
        ("LONE", "2025-04"): (1, 1),
        ("LONE", "all"): (1, 1),
    }
    jan_and_mar_df = activity.estimate_traders_across_months(
        sketches.filter(F.month("month").isin(1, 3))
    )
    assert jan_and_mar_df.first().accounts == pytest.approx(40_000, rel=0.03)


def test_order_value_quantile_rank_error_is_within_half_a_percent(crowd):
    hot_row, single_fill_row = sorted(activity.order_value_quantiles(crowd).collect())
    assert tuple(hot_row)[1:] == (
        90_000,
        *(pytest.approx(q * 90_000, abs=450) for q in (0.5, 0.9, 0.99)),
        90_000,
    )
    assert tuple(single_fill_row) == ("LONE", 1, 1.0, 1.0, 1.0, 1.0)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_similar_portfolios_match_brute_force_jaccard(spark, threshold):
    rng, holdings = Random(5), [set(range(6))] * 12
    for size in (3, 5, 7, 9, 14, 17, 30, 36, 70):
        base_portfolio = rng.sample(range(1, 120), size)
        for _ in range(14):
            sampled = {symbol for symbol in base_portfolio if rng.random() < 0.85}
            holdings.append(
                {0}
                | sampled
                | set(rng.sample(range(120), rng.randrange(1 + size // 4)))
            )
    orders = [
        {"account_id": n, "instrument": str(symbol)}
        for n, symbols in enumerate(holdings)
        for symbol in symbols
    ]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(holdings), 2)
        if min(len(left), len(right)) >= 5
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert len(expected) > 300
    assert_same_rows(
        find_similar_portfolios(
            table(spark, "trade_orders", orders), threshold, tile_rows=5
        ),
        expected,
    )


def test_correlated_instruments_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(6)
    sector_returns = rng.normal(0, 0.01, (6, 80))
    returns = {
        f"S{n:02d}": sector_returns[n % 6] + rng.normal(0, 0.005, 80) for n in range(60)
    }
    returns |= {f"TWIN{n}": returns["S00"] for n in range(7)}
    excluded_returns = {"FLAT": np.zeros(80), "YOUNG": returns["S01"][:49]}
    quotes = [
        {
            "instrument": symbol,
            "quote_date": date(2025, 1, 1) + timedelta(days=day),
            "closing_price": float(price),
        }
        for symbol, daily_returns in {**returns, **excluded_returns}.items()
        for day, price in enumerate(np.cumprod([10.0, *(1 + daily_returns)]))
    ]
    correlations = {
        pair: np.corrcoef(returns[pair[0]], returns[pair[1]])[0, 1]
        for pair in combinations(sorted(returns), 2)
    }
    expected_pairs = {pair: corr for pair, corr in correlations.items() if corr >= 0.8}

    actual = collect_rows(
        correlated_instruments(table(spark, "quotes", quotes), tile_rows=3)
    )
    assert (
        len({row[:2] for row in actual})
        == len(actual)
        >= 0.98 * len(expected_pairs)
        > 100
    )
    assert all(
        corr == pytest.approx(expected_pairs[left, right])
        for left, right, corr in actual
    )


def test_finds_all_correlated_pairs_in_stored_quotes(spark, medium_dir):
    expected = run_sql(medium_dir, similarity_sql.ALL_CORRELATED_PAIRS)
    assert_same_table(similarity.correlated_instruments(spark, medium_dir), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_paper_trading_matches_day_by_day_simulation(spark, request, tables):
    def compute_shares_and_profit(buy_price, sell_price):
        shares = float(round(1000 / buy_price))
        buy_value, sell_value = (
            round(shares * unit_price * 100) / 100
            for unit_price in (buy_price, sell_price)
        )
        cost, proceeds = (
            round((value + sign * round(max(value * 0.039, 5) * 100) / 100) * 100) / 100
            for value, sign in ((buy_value, 1), (sell_value, -1))
        )
        tax = round(round((proceeds - cost) * 100) / 100 * 0.19 * 100) / 100
        return shares, float(round(proceeds - cost - tax))

    data_dir = request.getfixturevalue(tables)
    closes = defaultdict(list)
    targets = defaultdict(list)
    expected = []
    closes_sql = (
        f"WITH {CLOSES_CTE} SELECT instrument, quote_date, closing_price FROM closes"
    )
    for symbol, *close in collect_rows(run_sql(data_dir, closes_sql)):
        closes[symbol].append(close)
    for symbol, author, *target in collect_rows(
        run_sql(data_dir, f"WITH {TARGETS_CTE} SELECT * FROM targets")
    ):
        targets[symbol, author].append(target)
    for (symbol, author), target_history in targets.items():
        position = None
        for day, price in sorted(closes[symbol]):
            _, target = max(
                (entry for entry in target_history if entry[0] < day),
                default=(None, None),
            )
            if position and price >= target:
                expected.append(
                    (
                        symbol,
                        author,
                        *position,
                        day,
                        price,
                        compute_shares_and_profit(position[1], price)[1],
                    )
                )
                position = None
            elif (
                not position
                and target
                and compute_shares_and_profit(price, target)[1] > 0
            ):
                position = (
                    day,
                    price,
                    target,
                    *compute_shares_and_profit(price, target),
                )
        if position:
            expected.append(
                (
                    symbol,
                    author,
                    *position,
                    None,
                    price,
                    compute_shares_and_profit(position[1], price)[1],
                )
            )
    assert len(expected) > 20
    assert_same_rows(upside_paper_trading(spark, data_dir), expected)


def test_tax_loss_harvest_matches_share_by_share_simulation(spark, medium_dir):
    sql = f"""
        WITH {CLOSES_CTE}, held AS (
            SELECT costs.* FROM ({lots_sql.RUNNING_AVERAGE_COST}) costs JOIN trade_orders USING (row_id)
            WHERE year({MARKET_TIME_EXPR}) <= 2025
            QUALIFY row_number() OVER (
                PARTITION BY costs.account_id, costs.instrument ORDER BY submission_time DESC, row_id DESC) = 1
        )
        SELECT account_id, taxable, instrument, held_quantity, average_cost, closing_price
        FROM held JOIN closes USING (instrument) JOIN ({lots_sql.YEARLY_TAX_STATEMENT}) USING (account_id)
        WHERE held_quantity > 0 AND tax_year = 2025 AND taxable >= 1
          AND quote_date = (SELECT max(quote_date) FROM closes WHERE year(quote_date) = 2025)
        ORDER BY closing_price / average_cost, instrument
    """
    remaining_gains, sales = {}, defaultdict(list)
    for account, taxable, symbol, held_quantity, cost, price in collect_rows(
        run_sql(medium_dir, sql)
    ):
        shares = np.arange(1, held_quantity + 1)
        gain = remaining_gains.setdefault(account, taxable)
        fees = np.maximum(shares * price * 0.039, 5)
        losses = shares * (cost - price) + fees
        if gain > 0 and 0.19 * losses[-1] > fees[-1]:
            idx = min(int(np.count_nonzero(losses < gain)), held_quantity - 1)
            remaining_gains[account] = max(gain - float(losses[idx]), 0.0)
            metrics = (
                price,
                float(fees[idx]),
                float(losses[idx]),
                remaining_gains[account],
                0.19 * (gain - remaining_gains[account]),
            )
            sales[account].append(
                (account, symbol, len(sales[account]) + 1, idx + 1, *metrics)
            )
    assert len(sales) > 3
    assert_same_rows(
        tax_loss_harvest(spark, medium_dir),
        [sale for account_sales in sales.values() for sale in account_sales],
    )
