"""Trading calendar lookup table. It has at most one row per day, so it is small enough to broadcast."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
)


class TradingCalendar:
    """The distinct `quote_date` values of a DataFrame, indexed in date order by a zero-based `session_no`."""

    def __init__(self, df: DataFrame):
        dates = df.agg(sort_array(collect_set("quote_date"))).first()[0]
        sessions = {
            "session_no": pa.array(range(len(dates)), pa.int32()),
            "session_date": pa.array(dates, pa.date32()),
            "previous_date": pa.array([None, *dates][:-1], pa.date32()),
        }
        self.length = len(dates)
        self._first_date = min(dates, default=None)
        self._sessions = df.sparkSession.createDataFrame(pa.table(sessions))

    def with_session_no(self, df: DataFrame) -> DataFrame:
        """Add the `session_no` for each row's `quote_date`."""
        session_lookup = self._sessions.select(
            col("session_date").alias("quote_date"), "session_no"
        )
        return df.join(broadcast(session_lookup), "quote_date")

    def with_session_date(self, df: DataFrame) -> DataFrame:
        """Add the `session_date` for each row's `session_no`."""
        return df.join(
            broadcast(self._sessions.select("session_no", "session_date")), "session_no"
        )

    def with_next_session_no(self, df: DataFrame, day: Column) -> DataFrame:
        """Add the `session_no` of the first session on or after `day`. Rows after the last session are dropped."""
        range_start = coalesce(date_add("previous_date", 1), "session_date")
        day_lookup = self._sessions.select(
            explode(sequence(range_start, "session_date")).alias("_day"), "session_no"
        )
        keyed_df = df.withColumn("_day", greatest(day, lit(self._first_date)))
        return keyed_df.join(broadcast(day_lookup), "_day").drop("_day")

    def as_points(self, df: DataFrame, value_col: str) -> DataFrame:
        """Convert dated rows to time series points of `value_col`, each valid only for its own session."""
        session_no = col("session_no")
        return self.with_session_no(df).select(
            "instrument",
            col(value_col).alias("value"),
            session_no.alias("first_step"),
            session_no.alias("last_step"),
        )
