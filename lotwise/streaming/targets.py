"""Streaming jobs that value price targets at the latest close and raise alerts when a quote hits a target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.quotes import filter_quotes_with_keys, latest_closes
from lotwise.operators.targets import (
    COVERAGE_KEYS,
    VALUATION_COLUMNS,
    current_targets,
    with_actual_price,
)
from lotwise.operators.upside import DEFAULT_INVESTMENT, with_projected_profit
from lotwise.relational.joins import salted_join
from lotwise.schemas import QUOTE_KEYS, TARGET_SCHEMA, TARGET_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.storage.tables import AppendTable, UpsertTable, collect_partition_values
from lotwise.streaming.job import StreamJob
from lotwise.tariff import STANDARD_TARIFF, Tariff

# A price band is about 4% wide. Quotes spanning more than _MAX_BANDS bands are expanded only to bands with targets.
_BAND_WIDTH = 0.04
_MAX_BANDS = 8
_TARGETS_PER_SALT = 1000
_JOIN_KEYS = ["instrument", "period", "band"]
_QUOTE_RANGE_COLUMNS = ("quote_id", *QUOTE_KEYS, "min_price", "max_price")


class LiveUpsideStream(StreamJob):
    """Values each author's current target at the latest close and upserts the result into `upside`.

    The streaming state holds one close per instrument. A late quote for an earlier day leaves the state unchanged,
    while a correction for the same day overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        investment: float = DEFAULT_INVESTMENT,
        tariff: Tariff = STANDARD_TARIFF,
    ):
        super().__init__(spark, folder, interval)
        self.investment = investment
        self.tariff = tariff
        self.upside = UpsertTable(spark, f"{folder}/upside", COVERAGE_KEYS)

    def start(self, quotes: DataFrame, targets: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of quotes. `targets` is a static table and is read once."""
        current_targets_df = checkpoint(current_targets(targets))

        def upsert_valuations(closes: DataFrame, batch_id: int) -> None:
            # Checkpointing consumes the whole micro-batch, so the state is committed even if the join short-circuits.
            valuations = with_projected_profit(
                with_actual_price(current_targets_df, checkpoint(closes)),
                self.investment,
                self.tariff,
            )
            self.upside.upsert(
                valuations.select(
                    *TARGET_KEYS, "upside", "quote_date", *VALUATION_COLUMNS
                ),
                batch_id,
            )

        return [
            self._start(
                latest_closes(quotes)
                .writeStream.outputMode("update")
                .foreachBatch(upsert_valuations),
                "upside",
            )
        ]

    def read(self) -> DataFrame:
        """Return the current target valuations."""
        return self.upside.read()


class TargetAlertStream(StreamJob):
    """Appends to `alerts` each quote whose price range contains a target published 1 to `watch_days` days earlier.

    Either side may arrive first and lateness is unbounded, so both are stored once, in the `quotes` and `targets`
    tables, partitioned into periods of `watch_days` days. Each micro-batch reads only the partitions its rows can
    match. Within those, a quote is joined only to targets in the price bands it overlaps, and skewed bands are salted.

    All joins are sort-merge joins. Spark estimates the size of a side from its compressed files, before it is exploded
    by period, band and salt, and would otherwise broadcast millions of rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        watch_days: int = 30,
    ):
        super().__init__(spark, folder, interval)
        self.watch_days = watch_days
        self.quotes = AppendTable(
            spark, f"{folder}/quotes", self._period(col("quote_date"))
        )
        self.targets = AppendTable(
            spark, f"{folder}/targets", self._period(col("created_at"))
        )
        self.alerts = AppendTable(spark, f"{folder}/alerts")

    def start(self, quotes: DataFrame, targets: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of quotes and a stream of targets."""
        valid_quotes = filter_quotes_with_keys(quotes).filter(
            (col("volume") > 0) & (col("min_price") <= col("max_price"))
        )
        events = valid_quotes.select(*_QUOTE_RANGE_COLUMNS).unionByName(
            targets.select(*TARGET_SCHEMA).dropna(), allowMissingColumns=True
        )
        return [self._start(events.writeStream.foreachBatch(self._raise), "alerts")]

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()

    def _raise(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes = batch_df.filter(isnotnull("quote_date")).select(*_QUOTE_RANGE_COLUMNS)
        targets = batch_df.filter(isnull("quote_date")).select(*TARGET_SCHEMA)
        quote_periods = collect_partition_values(quotes, self.quotes.partition)
        target_periods = collect_partition_values(targets, self.targets.partition)
        new_targets = targets.distinct()
        if batch_id > 0:
            new_targets = new_targets.join(
                self.targets.read(batch_id - 1, target_periods).hint("merge"),
                list(TARGET_SCHEMA),
                "left_anti",
            )
        self.quotes.append(quotes, batch_id)
        self.targets.append(new_targets, batch_id)

        candidate_targets = self.targets.read(
            batch_id, quote_periods | {period - 1 for period in quote_periods}
        )
        alerts = self._touches(self.quotes.added(batch_id), candidate_targets)
        if batch_id > 0:
            previous_quotes = self.quotes.read(
                batch_id - 1, target_periods | {period + 1 for period in target_periods}
            )
            alerts = alerts.unionByName(
                self._touches(previous_quotes, self.targets.added(batch_id))
            )
        self.alerts.append(alerts, batch_id)

    def _touches(self, quotes: DataFrame, targets: DataFrame) -> DataFrame:
        keyed_targets = targets.withColumns(
            {"period": self.targets.partition, "band": _price_band("upside")}
        )
        num_salts = ceil(count("*") / _TARGETS_PER_SALT).alias("salts")
        salt_counts = checkpoint(
            keyed_targets.groupBy(*_JOIN_KEYS).agg(num_salts)
        ).hint("merge")
        salt = pmod(xxhash64(*TARGET_SCHEMA), coalesce("salts", lit(1)))
        skewed_keys = salt_counts.filter(col("salts") > 1)
        salted_targets = salted_join(
            keyed_targets, skewed_keys, _JOIN_KEYS, list(TARGET_SCHEMA), "left"
        ).withColumn("salt", salt)

        window_start = date_sub("quote_date", self.watch_days)
        window_end = date_sub("quote_date", 1)
        min_band = _price_band("min_price")
        max_band = _price_band("max_price")
        exploded_quotes = quotes.withColumn(
            "period",
            explode(sequence(self._period(window_start), self._period(window_end))),
        )
        narrow_quotes = exploded_quotes.filter(
            max_band - min_band < _MAX_BANDS
        ).withColumn("band", explode(sequence(min_band, max_band)))
        wide_quotes = (
            exploded_quotes.filter(max_band - min_band >= _MAX_BANDS)
            .join(salt_counts, _JOIN_KEYS[:2])
            .filter(col("band").between(min_band, max_band))
        )
        return (
            narrow_quotes.join(salt_counts, _JOIN_KEYS)
            .unionByName(wide_quotes)
            .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
            .join(salted_targets.hint("merge"), [*_JOIN_KEYS, "salt"])
            .filter(col("created_at").between(window_start, window_end))
            .filter(col("upside").between(col("min_price"), col("max_price")))
            .select(*TARGET_KEYS, "upside", "quote_id", "quote_date")
        )

    def _period(self, date_col: Column) -> Column:
        return floor(unix_date(date_col) / self.watch_days)


def _price_band(price_col: str) -> Column:
    """Return the log-scale band index of a price: non-negative, non-decreasing in price and defined for any price."""
    return floor(
        log(least(greatest(col(price_col) * 1e4, lit(1.0)), lit(1e16))) / _BAND_WIDTH
    )
