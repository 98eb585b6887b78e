"""Streaming ingestion of broker exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, sha2, struct
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.money import sum_where
from lotwise.relational.joins import null_safe_join
from lotwise.sources.exports import load_exports
from lotwise.storage.tables import AppendTable, collect_partition_values, hash_bucket
from lotwise.streaming.job import StreamJob
from lotwise.tariff import STANDARD_TARIFF, Tariff

_DELIVERY_KEYS = ("account_id", "digest")


class ExportIngestStream(StreamJob):
    """Ingests each delivery once, deduplicating files by account and content hash across all batches.

    Every file is logged in `files` with its content digest. For a new delivery, the orders are appended to `orders`
    or, if it is rejected, the verdict to `refused`. `files` is hash-partitioned by digest, and a batch reads only the
    buckets of its own files. Set `buckets` to several times the number of files per batch, and never change it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        tariff: Tariff = STANDARD_TARIFF,
        buckets: int = 16,
    ):
        super().__init__(spark, folder, interval)
        self.tariff = tariff
        self.files = AppendTable(
            spark, f"{folder}/files", hash_bucket(buckets, "digest")
        )
        self.orders = AppendTable(spark, f"{folder}/orders")
        self.refused = AppendTable(spark, f"{folder}/refused")

    def start(self, exports_df: DataFrame) -> list[StreamingQuery]:
        """Start ingesting a stream of export files, such as the output of `stream_export_files`.

        Each row needs a unique `export_id`, an `account_id` and `content`.
        """
        return [self._start(exports_df.writeStream.foreachBatch(self._load), "exports")]

    def read(self) -> DataFrame:
        """Return per-account metrics on the files received and the orders loaded."""

        def aggregate_by_account(table: AppendTable, **metrics: Column) -> DataFrame:
            return (
                table.read()
                .groupBy("account_id")
                .agg(*(metric.alias(name) for name, metric in metrics.items()))
            )

        order_metrics_df = aggregate_by_account(
            self.orders,
            orders=count("*"),
            filled_shares=sum_where(col("status") == "Filled", col("filled_quantity")),
            last_submission=F.max("submission_time"),
        )
        summary_df = aggregate_by_account(
            self.files, files=count("*"), deliveries=count_distinct("digest")
        )
        for metrics_df in (
            aggregate_by_account(self.refused, refused=count("*")),
            order_metrics_df,
        ):
            summary_df = null_safe_join(summary_df, metrics_df, ["account_id"], "left")
        return summary_df.fillna(0, ["refused", "orders", "filled_shares"])

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate on the small metadata table to avoid shuffling file contents by digest.
        metadata_df = batch_df.withColumns(
            {"digest": sha2("content", 256), "batch_id": lit(batch_id)}
        ).drop("content")
        self.files.append(metadata_df, batch_id)
        batch_files_df = self.files.added(batch_id)
        seen_files_df = self.files.read(
            batch_id, collect_partition_values(batch_files_df, self.files.partition)
        )
        new_deliveries_df = (
            null_safe_join(
                seen_files_df,
                batch_files_df.select(*_DELIVERY_KEYS).distinct(),
                _DELIVERY_KEYS,
                "left_semi",
            )
            .groupBy(*_DELIVERY_KEYS)
            .agg(F.min(struct("batch_id", "export_id")).alias("first"))
            .filter(col("first.batch_id") == batch_id)
            .select("first.export_id")
        )
        load_result = load_exports(
            batch_df.join(new_deliveries_df, "export_id", "left_semi"), self.tariff
        )
        self.orders.append(load_result.rows, batch_id)
        self.refused.append(load_result.refused, batch_id)
