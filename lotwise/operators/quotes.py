"""Parse the raw exchange feed into typed quotes and deduplicate them to one closing price per instrument and day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, struct, when

from lotwise.functions.money import is_positive_finite
from lotwise.functions.parsing import first_matching_condition, parse_as
from lotwise.relational.ranking import get_latest_per_key
from lotwise.relational.shaping import with_pushdown_barrier
from lotwise.schemas import QUOTE_SCHEMA, QUOTE_KEYS, SHEET_ROW_SCHEMA


def parse_and_validate_quotes(raw_df: DataFrame) -> DataFrame:
    """Parse all fifteen source columns and select the nine quote columns.

    `error` names the first column that fails to parse, even if it is not selected; all nine quote columns are then
    null. The original values are preserved in the `raw` struct, and other columns pass through.
    """
    passthrough_cols = [name for name in raw_df.columns if name not in SHEET_ROW_SCHEMA]
    parsed_df = raw_df.select(
        *passthrough_cols,
        struct(*SHEET_ROW_SCHEMA).alias("raw"),
        *(
            parse_as(col(name), dtype).alias(name)
            for name, dtype in SHEET_ROW_SCHEMA.items()
        ),
    )
    error = first_matching_condition(
        {
            name: isnull(name)
            for name, dtype in SHEET_ROW_SCHEMA.items()
            if dtype != "string"
        }
    )
    return with_pushdown_barrier(parsed_df.withColumn("error", error)).select(
        *passthrough_cols,
        "raw",
        "error",
        *(when(isnull("error"), col(name)).alias(name) for name in QUOTE_SCHEMA),
    )


def filter_quotes_with_keys(quotes: DataFrame) -> DataFrame:
    """Keep rows with a non-null instrument and quote date."""
    return quotes.filter(isnotnull("instrument") & isnotnull("quote_date"))


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a positive, finite closing price."""
    return filter_quotes_with_keys(quotes).filter(
        is_positive_finite(col("closing_price"))
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the most recently loaded valid quote per instrument and day, so corrections replace earlier values."""
    return get_latest_per_key(filter_valid_quotes(quotes), QUOTE_KEYS, "quote_id").drop(
        "quote_id"
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the instrument, date and closing price of each quote kept by `deduplicate_quotes`."""
    return deduplicate_quotes(quotes.select("quote_id", *QUOTE_KEYS, "closing_price"))


def latest_closes(quotes: DataFrame) -> DataFrame:
    """Return each instrument's latest closing price and its date, even if stale. Also supports streaming DataFrames."""
    quote_struct = struct("quote_date", "quote_id", "closing_price")
    return (
        filter_valid_quotes(quotes)
        .groupBy("instrument")
        .agg(F.max(quote_struct).alias("newest"))
        .select("instrument", "newest.quote_date", "newest.closing_price")
    )


def get_last_session_date(quotes: DataFrame) -> Column:
    """Return the latest date with a valid quote, as a scalar subquery."""
    return filter_valid_quotes(quotes).select(F.max("quote_date")).scalar()


def get_last_session_closes(quotes: DataFrame) -> DataFrame:
    """Return the closing prices for the latest date with a valid quote."""
    return get_daily_closes(
        quotes.filter(col("quote_date") == get_last_session_date(quotes))
    )


def instrument_date_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date.

    With one row per instrument and day, the partition size is bounded by the number of calendar days.
    """
    return Window.partitionBy("instrument").orderBy("quote_date")


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add `daily_return`, the relative change from the previous close. It is null for an instrument's first close."""
    return closes.withColumn(
        "daily_return",
        col("closing_price") / lag("closing_price").over(instrument_date_window()) - 1,
    )


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Compute the daily return per instrument and date, excluding each instrument's first close."""
    return (
        with_daily_return(closes)
        .filter(isnotnull("daily_return"))
        .select(*QUOTE_KEYS, "daily_return")
    )
