"""Corpus table readers, the document join key, and helpers for filtering documents by key."""

import itertools
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, content: long>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: doc_id, quality and toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that training data must not contain: item_id and text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Uses the faster built-in `lower` when every character is a single byte."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def assign_fold(num_folds: int) -> Column:
    """Assign a train/test fold from the CRC-32 of doc_id as a string. A null id is hashed as the empty string."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary"))
        % num_folds
    )


def document_key(*extra_columns: str) -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same doc_id."""
    content_hash = xxhash64(text_or_empty(), *extra_columns)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `excluded.key`, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    return (
        docs.withColumn(key_col, document_key())
        .join(excluded.select(col("key").alias(key_col)), key_col, "anti")
        .drop(key_col)
    )


def select_documents(
    docs: DataFrame, selection: DataFrame, *extra_key_columns: str
) -> DataFrame:
    """For each row of `selection`, return the document matching `key` repeated `copies` times, preserving all columns.

    Documents are deduplicated by key, keeping an arbitrary row. Each task deduplicates locally before the only shuffle.
    """
    key_col, row_num_col, copies_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "turn", "copies")
    )
    copy_counts = selection.filter(col("copies") > 0).select(
        col("key").alias(key_col), col("copies").alias(copies_col)
    )
    return (
        docs.withColumn(key_col, document_key(*extra_key_columns))
        .withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .filter(col(row_num_col) == 1)
        .join(copy_counts, key_col)
        .withColumn(row_num_col, explode(sequence(lit(1), col(copies_col))))
        .drop(key_col, row_num_col, copies_col)
    )
