"""Exact deduplication with content-defined chunking, using only DataFrame operations.

Chunk boundaries depend on the content, so texts that share a passage also share its chunks. Chunks are shuffled once,
after map-side aggregation, to check for fingerprint collisions. Each text is then represented by its recipe, the
ordered list of its chunk identifiers. Two recipes are equal if and only if their texts are equal, so full documents
are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.documents import document_key, lower_ascii, text_or_empty
from lotwise.llm.frames import salted_join, materialize

_MAX_SENTENCE_LENGTH = 1024
_SENTENCE_PATTERN = rf"[^.\n]{{1,{_MAX_SENTENCE_LENGTH}}}[.\n]?|[.\n]"


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 32, fingerprint_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing and mark the largest doc_id in each group as kept.

    Returns one row per input row: key, doc_id, keep_id, group_size, kept and text_sha256. `sentences_per_chunk` and
    `fingerprint_bits` only affect performance; fingerprint collisions are resolved by comparing chunk bytes.

    A null text is treated as empty. A null doc_id is kept only if its group has no non-null id. Duplicate rows each
    count toward `group_size` and get the same `kept` value; `select_documents` deduplicates them. Texts are compared
    in full regardless of length, an empty input produces no rows, and other columns are ignored.
    """
    chunked = _chunk_texts(docs, sentences_per_chunk, fingerprint_bits)
    doc_fingerprints = materialize(
        chunked.select("key", "fingerprints", sha2("text", 256).alias("text_sha256"))
    )
    recipes = _resolve_fingerprint_collisions(doc_fingerprints, chunked)
    aggregations = F.max("key.doc_id").alias("keep_id"), count("*").alias("group_size")
    groups = materialize(recipes.groupBy("recipe").agg(*aggregations))
    return salted_join(recipes, groups, "recipe", "group_size", ["key"]).select(
        "key",
        "key.doc_id",
        "keep_id",
        "group_size",
        col("key.doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _chunk_texts(
    docs: DataFrame, sentences_per_chunk: int, fingerprint_bits: int
) -> DataFrame:
    """Split each normalized text into chunks and fingerprint them. Sentence hashes determine the chunk boundaries."""
    sentences = col("sentences")
    chunk_ends = col("ends")

    def mark_chunk_end(sentence: Column, index: Column) -> Column:
        is_boundary = (F.hash(sentence) % sentences_per_chunk == 0) | (
            octet_length(sentence) >= _MAX_SENTENCE_LENGTH
        )
        return when(is_boundary | (index == size(sentences) - 1), index)

    def build_chunk(last: Column, index: Column) -> Column:
        first = coalesce(get(chunk_ends, index - 1) + 1, lit(0))
        return array_join(
            transform(sequence(first, last), lambda position: get(sentences, position)),
            "",
        )

    def compute_fingerprint(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - fingerprint_bits)

    return (
        docs.select(
            document_key().alias("key"), lower_ascii(text_or_empty()).alias("text")
        )
        .withColumn("sentences", regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0))
        .withColumn("ends", array_compact(transform(sentences, mark_chunk_end)))
        .withColumn("chunks", transform(chunk_ends, build_chunk))
        .withColumn("fingerprints", transform("chunks", compute_fingerprint))
    )


def _resolve_fingerprint_collisions(
    doc_fingerprints: DataFrame, chunked: DataFrame
) -> DataFrame:
    """Build each document's recipe, adding variant numbers to distinguish chunks whose fingerprints collide."""
    chunks = (
        chunked.select(
            "key",
            posexplode_outer(arrays_zip("fingerprints", "chunks")).alias(
                "place", "pair"
            ),
        )
        .filter(col("place").isNotNull())
        .select(
            "key",
            "place",
            col("pair.fingerprints").alias("fingerprint"),
            col("pair.chunks").alias("chunk"),
        )
    )
    collisions = materialize(
        chunks.groupBy("fingerprint")
        .agg(
            (F.min("chunk") != F.max("chunk")).alias("ambiguous"),
            count("*").alias("uses"),
        )
        .filter("ambiguous")
        .drop("ambiguous")
    )
    if collisions.isEmpty():
        return doc_fingerprints.withColumnRenamed("fingerprints", "recipe")

    colliding_chunks = materialize(
        salted_join(chunks, collisions, "fingerprint", "uses", ["key", "place"]).drop(
            "uses"
        )
    )
    variants = (
        colliding_chunks.groupBy("fingerprint", "chunk")
        .agg(count("*").alias("uses"))
        .withColumn(
            "variant",
            row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")),
        )
        .drop("fingerprint")
    )
    doc_variants = (
        salted_join(colliding_chunks, variants, "chunk", "uses", ["key", "place"])
        .groupBy("key")
        .agg(sort_array(collect_set(struct("place", "variant"))).alias("variants"))
    )
    return doc_fingerprints.join(doc_variants, "key", "left").withColumn(
        "recipe", struct("fingerprints", "variants")
    )
