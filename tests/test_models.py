"""Model tests on held-out data and on synthetic data with known expected results."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from lotwise import Tariff
from lotwise.models import allocation
from lotwise.models.anomalies import score_orders
from lotwise.models.market_state import compute_market_state
from lotwise.models.order_fills import build_order_features, predict_order_fills
from lotwise.models.price_ranges import build_range_features
from lotwise.models.segments import PROFILE_FEATURES, segment_investors
from lotwise.models.target_hits import build_target_features
from lotwise.operators.backtests import target_hit_backtest
from lotwise.operators.holdings import compute_position_values
from lotwise.queries import models
from lotwise.queries.common_sql import CLOSES_CTE, TARGETS_CTE
from lotwise.schemas import TARGET_KEYS
from lotwise.sources.tables import read_orders, read_quotes, read_targets
from tests.support.comparison import assert_same_rows, collect_rows, run_sql
from tests.support.rows import table


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_fill_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored = models.order_fill_model(spark, medium_dir).toPandas()
    assert len(scored) >= 2000 and scored.probability.between(0, 1).all()
    assert area_under_curve(scored.executed, scored.probability) >= 0.75
    assert abs(scored.probability.mean() - scored.executed.mean()) <= 0.05


def test_hit_model_meets_auc_threshold_on_matured_targets(spark, medium_dir):
    outcomes = target_hit_backtest(
        read_targets(spark, medium_dir), read_quotes(spark, medium_dir), 30
    ).toPandas()
    scored = models.target_hit_model(spark, medium_dir).toPandas()
    assert (
        len(scored) == (outcomes.created_at >= models.CUTOFF_DATE).sum()
        and scored.probability.between(0, 1).all()
    )
    labeled = scored.merge(outcomes[outcomes.matured], on=list(TARGET_KEYS))
    assert (
        len(labeled) >= 100
        and area_under_curve(labeled.hit_date.notna(), labeled.probability) >= 0.7
    )


def test_range_forecast_beats_previous_range_baseline(spark, medium_dir):
    forecasts = models.price_range_forecast(spark, medium_dir).toPandas()
    assert (
        len(forecasts) >= 1000
        and forecasts.predicted_range.between(0, math.inf, inclusive="left").all()
    )
    mae = (
        forecasts[["predicted_range", "previous_range"]]
        .sub(forecasts.actual_range, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_range <= 0.9 * mae.previous_range


def test_features_have_no_lookahead_bias(spark, awkward_dir):
    cutoff = lit(date(2025, 11, 12))
    quotes = read_quotes(spark, awkward_dir)
    price_factor = when(col("quote_date") >= cutoff, 1.3).otherwise(1.0)
    perturbed_quotes = quotes.withColumns(
        {name: col(name) * price_factor for name in ("closing_price", "max_price")}
    )
    orders = read_orders(spark, awkward_dir).where(
        col("submission_time").cast("date") <= cutoff
    )
    targets = read_targets(spark, awkward_dir).where(col("created_at") < cutoff)
    builders = [
        lambda prices: build_order_features(orders, prices).select(
            "row_id", "features"
        ),
        lambda prices: build_target_features(
            targets, compute_market_state(prices), 30
        ).select(*TARGET_KEYS, "features"),
        lambda prices: build_range_features(prices)
        .where(col("quote_date") <= cutoff)
        .drop("actual_range", "label"),
    ]
    for build in builders:
        baseline = sorted(build(quotes).collect())
        assert baseline and baseline == sorted(build(perturbed_quotes).collect())


@pytest.mark.parametrize(
    ("history", "least", "most"),
    [(0, 0.5, 0.5), (1, 0.9, 1), (19, 0.9, 1), (40, 0.9, 1)],
)
def test_fill_model_handles_empty_or_single_class_training_data(
    spark, out, history, least, most
):
    recent_order = {"submission_time": datetime(2026, 1, 5), "instrument": None}
    orders = table(spark, "trade_orders", [*[{}] * history, recent_order])
    (scored,) = predict_order_fills(
        orders, table(spark, "quotes", [{}]), out, models.CUTOFF_DATE
    ).collect()
    assert least <= scored.probability <= most


def test_segments_have_low_inertia_and_centroids_are_written(spark, medium_dir, out):
    accounts = segment_investors(read_orders(spark, medium_dir), out).toPandas()
    features = np.column_stack(
        [np.log(accounts[list(PROFILE_FEATURES[:4])]), accounts.sell_share]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[accounts.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        squared_distances[np.arange(len(scaled)), accounts.segment].sum()
        <= 0.55 * (scaled**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() >= 0.95
    written = (
        spark.read.parquet(f"{out}/segment_centres")
        .orderBy("segment")
        .select(*PROFILE_FEATURES)
        .toPandas()
    )
    assert written.to_numpy() == pytest.approx(centroids)
    scaling = zip(
        PROFILE_FEATURES,
        features.mean(axis=0).tolist(),
        features.std(axis=0).tolist(),
        strict=True,
    )
    assert_same_rows(spark.read.parquet(f"{out}/segment_scaling"), scaling)


def test_five_distinct_profiles_among_duplicates_use_all_five_segments(spark, out):
    prices = [10.0] * 60 + [10.001, 10.002, 500.0, 90_000.0]
    orders = table(
        spark,
        "trade_orders",
        [{"account_id": n, "price": price} for n, price in enumerate(prices)],
    )
    assert {row.segment for row in segment_investors(orders, out).collect()} == set(
        range(5)
    )


def test_only_injected_anomalies_are_flagged(spark):
    normal_orders = [
        {
            "price": 10 + n % 5 / 10,
            "quantity": 10 + n % 7,
            "submission_time": datetime(2025, 1, 16 + n % 9, 9 + n % 3),
        }
        for n in range(900)
    ]
    injected = [
        ({"price": 102.0}, "price"),
        ({"price": 0.0}, "price"),
        ({"quantity": 20_000}, "size"),
        ({"submission_time": datetime(2025, 1, 20, 2)}, "timing"),
        ({"price": None, "instrument": None, "account_id": 2}, None),
    ]
    orders = table(
        spark, "trade_orders", [order for order, _ in injected] + normal_orders
    )
    quotes = table(
        spark,
        "quotes",
        [
            {},
            {
                "quote_date": date(2025, 1, 15) + timedelta(days=4),
                "closing_price": 100.0,
            },
        ],
    )
    assert_same_rows(
        score_orders(orders, quotes)
        .where(col("score") >= 0)
        .select("row_id", "reason"),
        enumerate([reason for _, reason in injected] + [None] * len(normal_orders), 1),
    )


def test_scoring_shuffles_orders_three_times_without_baseline_columns(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    score_orders(
        table(spark, "trade_orders", [{}]), table(spark, "quotes", [{}])
    ).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: (.*row_id#.*)", capsys.readouterr().out
    )
    assert len(shuffles) == 3
    assert all(
        int(width) <= 10 and not re.search("habit|going_rate", columns)
        for width, columns in shuffles
    )


def test_allocation_depends_on_existing_holdings(spark):
    """Check hand-calculated allocations with no fees or tax. A lot's score is profit - value * covariance / 4000.

    Per ticket, an empty account scores SWING at 400 - 100 = 300, then 100; DEAR at (1500 - 1125) / 3 = 125; CALM at
    100 - 10 = 90, then 70, 50 and 30. Holding 8000 of SWING lowers the SWING score by 1600 and the DEAR score by
    about 200. Holding 3000 of DEAR lowers the DEAR score by 750 and the SWING score by about 150.
    """
    prices = [
        ("SWING", 100.0, 140.0),
        ("DEAR", 3000.0, 4500.0),
        ("CALM", 10.0, 11.0),
        ("TOO DEAR", 4001.0, 9000.0),
    ]
    risk = [
        ("SWING", 2.0, 0.1, 0.4),
        ("DEAR", 1.0, 0.1, 0.9),
        ("CALM", 0.0, 0.1, 0.08),
        ("TOO DEAR", 0.0, 0.1, 0.0),
    ]
    holdings = [(1, "SWING", 8000.0), (2, "DEAR", 3000.0)]
    purchases = allocation.choose_purchases(
        spark.range(3).toDF("account_id"),
        spark.createDataFrame(holdings, ["account_id", "instrument", "market_value"]),
        spark.createDataFrame(prices, ["instrument", "closing_price", "consensus"]),
        spark.createDataFrame(
            risk, ["instrument", "beta", "market_variance", "own_variance"]
        ),
        allocation.Mandate(budget=4000, tickets=4, risk_aversion=1.0, confidence=1.0),
        Tariff(commission_rate=0, minimum_commission=0, tax_rate=0),
    )
    assert_same_rows(
        purchases.select("account_id", "instrument", "shares", "cost"),
        [
            (0, "SWING", 10, 1000.0),
            (0, "DEAR", 1, 3000.0),
            (1, "CALM", 400, 4000.0),
            (2, "SWING", 10, 1000.0),
            (2, "CALM", 300, 3000.0),
        ],
    )


def test_allocation_uses_old_target_and_rejects_100x_outlier_on_score(spark):
    days = [date(2025, 1, 1) + timedelta(days=day) for day in range(4)]
    quotes = [
        {"instrument": name, "quote_date": day}
        for name in ("OLD", "TYPO")
        for day in days
    ]
    old_target = {"instrument": "OLD", "upside": 35.0, "created_at": date(2020, 1, 1)}
    targets = [old_target, {"instrument": "TYPO", "upside": 1000.0}]
    inputs = (
        table(spark, "trade_orders", [{}]),
        table(spark, "quotes", quotes),
        table(spark, "price_targets", targets),
    )
    assert [
        row.instrument for row in allocation.allocate_budget(*inputs).collect()
    ] == ["OLD"]


def test_allocation_matches_brute_force_reference(spark, medium_dir):
    mandate = allocation.Mandate(budget=8000, tickets=4, confidence=0.8)
    orders, quotes, targets = (
        read(spark, medium_dir) for read in (read_orders, read_quotes, read_targets)
    )
    # Double the price targets so that many instruments compete for the tickets.
    targets = targets.withColumn("upside", col("upside") * 2)
    risks = {
        row.instrument: row
        for row in allocation.compute_instrument_risk(
            quotes, mandate.min_returns
        ).collect()
    }
    consensus_sql = f"""
        WITH {CLOSES_CTE}, {TARGETS_CTE} SELECT instrument, closing_price, 2 * median(upside) FROM current_targets JOIN closes
        USING (instrument) WHERE quote_date = (SELECT max(quote_date) FROM closes) GROUP BY ALL
    """
    candidates = collect_rows(run_sql(medium_dir, consensus_sql))
    holdings = defaultdict(
        dict,
        {
            account: {}
            for (account,) in orders.select("account_id").distinct().collect()
        },
    )
    for account, instrument, value in compute_position_values(orders, quotes).collect():
        holdings[account][instrument] = value

    expected = []
    for account, positions in holdings.items():
        exposure = sum(
            value * (risks[name].beta if name in risks else 1)
            for name, value in positions.items()
        )
        exposure = 8000 * math.sinh(round(10 * math.asinh(exposure / 8000)) / 10)
        lots, allocated = [], Counter()
        for name, price, consensus in candidates:
            _, beta, market_var, own_var = risks[name]
            tickets = math.ceil(price * 1.039 / 2000)
            target_return = consensus / price - 1
            value = tickets * 2000 / 1.039 // price * price
            proceeds = value * (1 + 0.8 * target_return)
            profit = 0.81 * (proceeds - max(proceeds * 0.039, 5) - value * 1.039)
            for prior_lots in range(4 // tickets):
                self_cov = (
                    (beta**2 * market_var + own_var + 0.16 * target_return**2)
                    * value
                    * (prior_lots + 0.5)
                )
                penalty = (
                    4
                    * value
                    * (
                        beta * market_var * exposure
                        + own_var * positions.get(name, 0)
                        + self_cov
                    )
                    / 8000
                )
                if profit > 4 * value * self_cov / 8000:
                    lots.append(((penalty - profit) / tickets, name, tickets))
        for _, name, tickets in sorted(lots):
            if allocated.total() + tickets <= 4:
                allocated[name] += tickets
        expected += [(account, *entry) for entry in allocated.items()]

    purchases = allocation.allocate_budget(orders, quotes, targets, mandate).toArrow()
    assert len({row[1:] for row in expected}) > mandate.tickets and {
        row[0] for row in expected
    } == set(holdings)
    assert_same_rows(
        purchases.select(["account_id", "instrument", "tickets"]), expected
    )
    for row in purchases.to_pylist():
        assert (
            row["cost"]
            <= 2000 * row["tickets"]
            < (row["shares"] + 1) * row["closing_price"] * 1.039
        )
