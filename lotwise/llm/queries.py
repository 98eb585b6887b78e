"""Predefined reports over a stored corpus. Each runs one operator on all documents with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from lotwise.llm.decontamination import (
    find_benchmark_overlaps,
    build_contamination_report,
)
from lotwise.llm.documents import (
    assign_fold,
    read_benchmark,
    read_documents,
    read_labels,
    text_or_empty,
)
from lotwise.llm.exact_dedup import find_exact_duplicates
from lotwise.llm.frames import materialize
from lotwise.llm.kneser_ney import train_language_model
from lotwise.llm.mixing import assign_cyclic_weights, mix_sources
from lotwise.llm.near_dedup import SimilarityConfig, find_near_duplicates
from lotwise.llm.quality import train_quality_model
from lotwise.llm.secret_scan import GENERIC_RULES, find_secrets
from lotwise.llm.sharding import assign_hilbert_shards
from lotwise.llm.suffix_dedup import remove_repeated_spans
from lotwise.llm.token_files import read_token_files, write_token_files
from lotwise.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 40
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
_RECORD_HEADER_BYTES = 16


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte passages, with a hash of the remainder."""
    return remove_repeated_spans(read_documents(spark, data_dir), depth=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with cyclic source weights 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's case-insensitive duplicate group and which document is retained."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = train_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    docs = read_documents(spark, data_dir)
    return build_contamination_report(
        docs, find_benchmark_overlaps(docs, read_benchmark(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(7) == 2
    model = train_language_model(
        docs.filter(~held_out), create_scratch_folder(spark, "language-model"), order=3
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a hash of the spans matched by the generic rules."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of equal row count, clustered by source, language and size."""
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        (octet_length(text_or_empty()).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        materialize(metadata), [col("source"), col("lang"), col("size")], NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% or higher Jaccard similarity on four-word shingles and flag the retained ones."""
    clusters = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, using a tokenizer from TOKENIZER_DIR, and summarize them per document."""
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_path, END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
