"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the stored tables, and returns rows of
`docs` with all input columns preserved, regardless of their names. The last stage adds `shard` and `slot`. Every
stage handles nulls, duplicate rows, texts of any length and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.llm.decontamination import find_benchmark_overlaps
from lotwise.llm.documents import (
    drop_documents,
    read_benchmark,
    read_documents,
    read_labels,
)
from lotwise.llm.frames import materialize
from lotwise.llm.mixing import assign_cyclic_weights, mix_sources
from lotwise.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from lotwise.llm.quality import train_quality_model
from lotwise.llm.queries import QUALITY_THRESHOLD, NUM_SHARDS, SOURCE_WEIGHTS
from lotwise.llm.sharding import assign_hilbert_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the stored labels. Null text is scored as empty text."""
    model = train_quality_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return docs.filter(model.score(col("text")) >= QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or that contain a shorter item in full."""
    return drop_documents(
        docs, find_benchmark_overlaps(docs, read_benchmark(spark, sf_dir))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Documents without words are dropped."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot. Shards have equal row counts and cluster by source, language and length."""
    return assign_hilbert_shards(
        docs, [col("source"), col("lang"), col("n_chars")], NUM_SHARDS
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output as Parquet for the next to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
