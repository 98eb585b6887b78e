"""Analyst price target history, upside and backtest queries."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import backtests, targets
from lotwise.plans.histories import write_target_history
from lotwise.sources.tables import read_orders, read_quotes, read_targets
from lotwise.storage.scratch import create_scratch_folder


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each analyst's targets, with validity intervals and revision direction."""
    return write_target_history(
        read_targets(spark, data_dir), create_scratch_folder(spark, "targets")
    )


def consensus_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus of current analyst targets per instrument, with the latest close."""
    return targets.consensus_targets(*_read_targets_and_quotes(spark, data_dir))


def upside_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's upside against the latest close available at publication."""
    return targets.upside_at_publication(*_read_targets_and_quotes(spark, data_dir))


def upside_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upside implied by active targets per instrument and trading session."""
    return targets.upside_history(*_read_targets_and_quotes(spark, data_dir))


def upside_paper_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trading on each analyst's targets and compare actual with projected profit."""
    return targets.simulate_paper_trading(*_read_targets_and_quotes(spark, data_dir))


def upside_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analyst's top five current targets by projected profit."""
    return targets.rank_targets_by_profit(*_read_targets_and_quotes(spark, data_dir))


def upside_investment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current target's profit by investment amount, allowing for whole shares and minimum commission."""
    return targets.sweep_investment_amounts(*_read_targets_and_quotes(spark, data_dir))


def target_hit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and when the price reached each target within 90 days."""
    return backtests.target_hit_backtest(*_read_targets_and_quotes(spark, data_dir))


def analyst_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank analysts by the hit rate of their matured targets."""
    return backtests.analyst_scorecard(target_hit_backtest(spark, data_dir))


def order_flow_around_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the instrument's order flow in the week before and the week after each target's publication."""
    return backtests.order_flow_around_targets(
        read_targets(spark, data_dir), read_orders(spark, data_dir)
    )


def _read_targets_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_targets(spark, data_dir), read_quotes(spark, data_dir)
