"""Batch and streaming readers for the stored Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with the table's declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed orders for all accounts."""
    return read_table(spark, data_dir, "trade_orders")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed daily quotes."""
    return read_table(spark, data_dir, "quotes")


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst price targets."""
    return read_table(spark, data_dir, "price_targets")


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new Parquet files from `folder`, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)
