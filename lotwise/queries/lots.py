"""Cost basis, tax lot and position queries computed from individual fills."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import harvest, lots
from lotwise.plans.histories import write_tax_statements
from lotwise.schemas import POSITION_KEYS
from lotwise.sources.tables import read_orders, read_quotes
from lotwise.storage.scratch import create_scratch_folder

TAX_YEAR = 2025


def running_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held quantity, moving average cost and realised gain after each priced fill."""
    return lots.running_average_cost(read_orders(spark, data_dir)).select(
        "row_id",
        *POSITION_KEYS,
        "order_side",
        "held_quantity",
        "average_cost",
        "covered_quantity",
        "realised_gain"
    )


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sell to its buy lots in FIFO order."""
    return lots.fifo_lot_matching(read_orders(spark, data_dir))


def yearly_tax_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised gain and tax per account and year, with losses carried forward."""
    return write_tax_statements(
        read_orders(spark, data_dir), create_scratch_folder(spark, "tax")
    )


def tax_loss_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the losing positions each account should sell at the end of 2025 and the resulting tax savings."""
    return harvest.tax_loss_harvest(
        read_orders(spark, data_dir), read_quotes(spark, data_dir), TAX_YEAR
    )


def oversell_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an account had sold more shares than it had bought."""
    return lots.find_oversold_periods(read_orders(spark, data_dir))
