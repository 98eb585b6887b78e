"""Recommend how each account should allocate its next investment.

The budget is split into equal units (tickets). Instruments are bought in lots, where a lot is the minimum number of
tickets needed to buy one share. A lot's score is its expected after-tax profit minus a risk charge for the annual
variance it adds to the account's holdings. Each additional lot of an instrument adds more variance than the previous
one. Lots with a positive standalone score are selected greedily by score per ticket, subject to the budget. The
tickets allocated to each instrument are then converted to whole shares.

The risk that the price misses the consensus target is modelled as extra variance, which grows with the square of the
target's distance from the price. Extreme or mistyped targets therefore score poorly, so no target or instrument has
to be filtered out.

Variance follows the single-index model (Sharpe, "A Simplified Model for Portfolio Analysis", 1963), ignoring the
covariance between new purchases. The score then depends on the account in only two ways: the market exposure of its
holdings, bucketed in steps of about 10%, and an extra charge on instruments it already holds. Instruments are
therefore ranked once per exposure step and lot size. For an account with h holdings and k tickets, the top k
candidates are among the first h + k of a ranking, which avoids a cross join of accounts and instruments.

Accounts are optimised independently. Their combined market impact on illiquid instruments is not modelled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    date_sub,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    rint,
    sequence,
    sinh,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from lotwise.models.market_state import plausible_return
from lotwise.operators.holdings import (
    compute_position_values,
    join_instrument_attributes,
)
from lotwise.operators.market import (
    SESSIONS_PER_YEAR,
    compute_session_returns,
    with_market_return,
)
from lotwise.operators.quotes import get_last_session_date, get_last_session_closes
from lotwise.operators.targets import compute_median_targets
from lotwise.relational.joins import salted_join
from lotwise.relational.ordered import OrderedGroups, running_sum
from lotwise.relational.ranking import get_top_n_per_key
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff

_EXPOSURE_STEP = 0.1


@dataclass(frozen=True)
class Mandate:
    """Allocation settings: the budget, the number of tickets it is split into, and the risk parameters.

    `confidence` is the probability that the price reaches the consensus. `risk_aversion` is relative to the budget,
    so the larger an account's holdings, the more a purchase must hedge them. An instrument needs at least
    `min_returns` daily returns for its risk to be estimated. If `target_days` is set, older targets are ignored.
    """

    budget: float = 10_000.0
    tickets: int = 10
    risk_aversion: float = 4.0
    confidence: float = 0.7
    target_days: int | None = None
    min_returns: int = 2


DEFAULT_MANDATE = Mandate()


def compute_instrument_risk(quotes: DataFrame, min_returns: int) -> DataFrame:
    """Compute each instrument's `beta` and its annualised `market_variance` and idiosyncratic `own_variance`."""
    market_variance = var_pop("market_return")
    beta = coalesce(
        try_divide(covar_pop("daily_return", "market_return"), market_variance),
        lit(0.0),
    )
    idiosyncratic_variance = greatest(
        var_pop("daily_return") - beta * beta * market_variance, lit(0.0)
    )
    return (
        with_market_return(
            compute_session_returns(quotes).filter(plausible_return().isNotNull())
        )
        .groupBy("instrument")
        .agg(
            count("*").alias("returns"),
            beta.alias("beta"),
            (market_variance * SESSIONS_PER_YEAR).alias("market_variance"),
            (idiosyncratic_variance * SESSIONS_PER_YEAR).alias("own_variance"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def compute_consensus_prices(
    quotes: DataFrame, targets: DataFrame, mandate: Mandate
) -> DataFrame:
    """Return the `closing_price` and `consensus` of each instrument with a target and a quote in the last session."""
    if mandate.target_days is not None:
        targets = targets.filter(
            col("created_at")
            >= date_sub(get_last_session_date(quotes), mandate.target_days)
        )
    return get_last_session_closes(quotes).join(
        compute_median_targets(targets), "instrument"
    )


def allocate_budget(
    orders: DataFrame,
    quotes: DataFrame,
    targets: DataFrame,
    mandate: Mandate = DEFAULT_MANDATE,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return one row per account and instrument to buy. Budget stays unspent if no remaining lot justifies its risk."""
    return choose_purchases(
        orders.select("account_id").distinct(),
        checkpoint(compute_position_values(orders, quotes)),
        compute_consensus_prices(quotes, targets, mandate),
        checkpoint(compute_instrument_risk(quotes, mandate.min_returns)),
        mandate,
        tariff,
    )


def choose_purchases(
    accounts: DataFrame,
    positions: DataFrame,
    prices: DataFrame,
    risk: DataFrame,
    mandate: Mandate,
    tariff: Tariff,
) -> DataFrame:
    """Allocate the budget as in `allocate_budget`, using precomputed inputs.

    Takes the outputs of `compute_position_values`, `compute_consensus_prices` and `compute_instrument_risk`.
    """
    exposures = checkpoint(
        _compute_account_exposure(accounts, positions, risk, mandate.budget)
    )
    # Safe to collect: the steps are logarithmic, so their count is bounded by the range of a double.
    steps = sorted(step for (step,) in exposures.select("step").distinct().collect())
    rankings = _rank_lots(
        _build_affordable_lots(prices, mandate, tariff).join(risk, "instrument"),
        steps,
        mandate,
    )
    account_ranks = exposures.withColumn(
        "rank", explode(sequence(lit(1), col("positions") + mandate.tickets))
    )

    holding_charge = _risk_charge(
        col("own_variance") * coalesce("market_value", lit(0.0)), mandate
    )
    first_lots = (
        salted_join(account_ranks, rankings, ["step", "rank"], ["account_id"])
        .join(positions, list(POSITION_KEYS), "left")
        .withColumn("risk_charge", col("risk_charge") + holding_charge)
    )
    prior_lot_count = col("earlier")
    candidate_lots = (
        get_top_n_per_key(
            first_lots,
            ["account_id", "tickets"],
            [-_risk_adjusted_score(), "instrument"],
            mandate.tickets,
        )
        .withColumn(
            "earlier",
            explode(sequence(lit(0), floor(mandate.tickets / col("tickets")) - 1)),
        )
        .filter(_has_positive_score(prior_lot_count, mandate))
        .withColumn(
            "risk_charge",
            col("risk_charge")
            + _risk_charge(
                _return_variance(mandate) * prior_lot_count * _purchase_value(), mandate
            ),
        )
    )
    allocations = (
        _select_lots_within_budget(candidate_lots, mandate.tickets)
        .groupBy(*POSITION_KEYS, "closing_price", "consensus")
        .agg(
            F.sum("tickets").alias("tickets"), F.sum("risk_charge").alias("risk_charge")
        )
    )
    return _with_purchase_columns(allocations, mandate, tariff)


def _build_affordable_lots(
    prices: DataFrame, mandate: Mandate, tariff: Tariff
) -> DataFrame:
    """Build one lot per affordable instrument, sized at the minimum number of `tickets` needed to buy one share."""
    share_cost = col("closing_price") + tariff.commission(col("closing_price"))
    lots = prices.filter(share_cost <= mandate.budget).withColumn(
        "tickets", ceil(share_cost / mandate.budget * mandate.tickets)
    )
    return _with_purchase_columns(lots, mandate, tariff)


def _with_purchase_columns(
    df: DataFrame, mandate: Mandate, tariff: Tariff
) -> DataFrame:
    """Add the whole `shares` that the `tickets` pay for, their `cost` with commission, and the `projected_profit`."""
    allocated_amount = col("tickets") * mandate.budget / mandate.tickets
    price = col("closing_price")
    spendable = least(
        allocated_amount / (1 + tariff.commission_rate),
        allocated_amount - tariff.minimum_commission,
    )
    expected_proceeds = col("shares") * (
        price + mandate.confidence * (col("consensus") - price)
    )
    return (
        df.withColumn("shares", floor(spendable / price))
        .withColumn("cost", _purchase_value() + tariff.commission(_purchase_value()))
        .withColumn(
            "projected_profit",
            tariff.after_tax(
                expected_proceeds - tariff.commission(expected_proceeds) - col("cost")
            ),
        )
    )


def _purchase_value() -> Column:
    return col("shares") * col("closing_price")


def _risk_adjusted_score() -> Column:
    return (col("projected_profit") - col("risk_charge")) / col("tickets")


def _has_positive_score(prior_lot_count: Column, mandate: Mandate) -> Column:
    """Check whether a lot would have a positive risk-adjusted score for an account with no holdings."""
    charge = _risk_charge(
        _return_variance(mandate) * (prior_lot_count + 0.5) * _purchase_value(), mandate
    )
    return nanvl(col("projected_profit") - charge, lit(0.0)) > 0


def _return_variance(mandate: Mandate) -> Column:
    """Return the variance of a new purchase's return: the sum of systematic, idiosyncratic and consensus variance."""
    consensus_variance = (
        mandate.confidence
        * (1 - mandate.confidence)
        * F.pow(col("consensus") / col("closing_price") - 1, 2)
    )
    return (
        col("beta") * col("beta") * col("market_variance")
        + col("own_variance")
        + consensus_variance
    )


def _risk_charge(covariance: Column, mandate: Mandate) -> Column:
    """Return the risk charge for a lot, given the covariance of its return with the value already invested."""
    return mandate.risk_aversion * _purchase_value() * covariance / mandate.budget


def _rank_lots(lots: DataFrame, steps: list[int], mandate: Mandate) -> DataFrame:
    """Rank the instruments whose first lot has a positive standalone score, per exposure step and lot size."""
    exposure = mandate.budget * sinh(col("step") * _EXPOSURE_STEP)
    covariance = (
        col("beta") * col("market_variance") * exposure
        + _return_variance(mandate) * _purchase_value() / 2
    )
    scored_lots = checkpoint(
        lots.filter(_has_positive_score(lit(0), mandate))
        .withColumn("step", explode(lit(steps).cast("array<int>")))
        .withColumn("risk_charge", _risk_charge(covariance, mandate))
        .withColumn("standing", -_risk_adjusted_score())
    )
    groups = OrderedGroups.of(
        scored_lots, ["step", "tickets"], ["standing", "instrument"]
    )
    return groups.with_running(rank=running_sum(lit(1))).rows()


def _select_lots_within_budget(lots: DataFrame, max_tickets: int) -> DataFrame:
    """Greedily select each account's candidate lots by descending score, skipping any that would exceed the budget."""
    lot = struct(
        (-_risk_adjusted_score()).alias("standing"),
        "instrument",
        "closing_price",
        "consensus",
        "tickets",
        "risk_charge",
    )

    def append_if_affordable(selected: Column, candidate: Column) -> Column:
        total_tickets = aggregate(
            selected.tickets, candidate.tickets, lambda acc, x: acc + x
        )
        return when(
            total_tickets <= max_tickets, concat(selected, array(candidate))
        ).otherwise(selected)

    lots_by_account = lots.groupBy("account_id").agg(
        sort_array(collect_list(lot)).alias("lots")
    )
    return lots_by_account.select(
        "account_id",
        inline(aggregate("lots", F.slice("lots", 1, 0), append_if_affordable)),
    )


def _compute_account_exposure(
    accounts: DataFrame, positions: DataFrame, risk: DataFrame, budget: float
) -> DataFrame:
    """Compute each account's number of `positions` and beta-weighted exposure `step`. A missing beta defaults to 1."""
    holdings = (
        join_instrument_attributes(positions, risk, "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("positions"),
            F.sum(col("market_value") * coalesce("beta", lit(1.0))).alias("exposure"),
        )
    )
    step = (
        rint(asinh(col("exposure") / budget) / _EXPOSURE_STEP)
        .try_cast("int")
        .alias("step")
    )
    return (
        accounts.join(holdings, "account_id", "left")
        .select("account_id", "positions", step)
        .fillna(0)
    )
