"""Random hyperplane locality-sensitive hashing (LSH) for cosine similarity search.

A random hyperplane separates two vectors with probability equal to their angle divided by pi (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", STOC 2002). A signature encodes the signs of a vector's projections
for several hyperplanes. Enough signatures are generated for similar vectors to share one with high probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, explode

from lotwise.storage.scratch import checkpoint

_NUM_HYPERPLANES = 2048
_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS
_MAX_CODES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class HyperplaneLSH:
    """An LSH scheme with a false negative rate of about `miss_rate` for pairs with cosine similarity `min_cosine`.

    The rate is much lower for more similar pairs. Signature length grows with `vectors`, the number of input
    vectors, to keep random collisions per vector low.
    """

    dimensions: int
    vectors: int
    min_cosine: float
    miss_rate: float = 0.001
    seed: int = 0

    @property
    def _parting_chance(self) -> float:
        return max(math.acos(self.min_cosine) / math.pi, 0.01)

    @property
    def signature_bits(self) -> int:
        """Number of hyperplanes per signature."""
        return max(self.vectors.bit_length() + 2, 8)

    @property
    def signatures(self) -> int:
        """Number of signatures per vector."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((1 - self._parting_chance) ** self.signature_bits))
        )

    def sign(self, items_df: DataFrame) -> DataFrame:
        """Hash each `content` vector into one row per `item` and `signature`, with a `summary` for `could_match`.

        Only the sign bits, one per hyperplane, are checkpointed (256 bytes per vector). A signature is a 64-bit hash
        of a sample of those bits, so it can cover any number of them, and is recomputed wherever it is needed.
        """

        def compute_sign_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hyperplanes = np.random.default_rng(self.seed).standard_normal(
                (self.dimensions, _NUM_HYPERPLANES)
            )
            for batch in _slice_batches(
                batches, _MAX_CODES_PER_BATCH // _NUM_HYPERPLANES
            ):
                vectors = (
                    batch["content"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(batch), self.dimensions)
                )
                sign_bits = np.packbits(vectors @ hyperplanes > 0, axis=1).view(
                    np.int64
                )
                yield pa.record_batch(
                    {"item": batch["item"], "sides": _to_list_array(sign_bits)}
                )

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(self.seed + 1)
            sampled_indices = rng.integers(
                _NUM_HYPERPLANES, size=(self.signature_bits, self.signatures)
            )
            initial_codes, *weights = rng.integers(
                2**63, size=(self.signature_bits + 1, self.signatures)
            )
            for batch in _slice_batches(
                batches, _MAX_CODES_PER_BATCH // self.signatures + 1
            ):
                sign_bits = np.unpackbits(
                    batch["sides"].flatten().to_numpy().view(np.uint8)
                ).reshape(len(batch), _NUM_HYPERPLANES)
                codes = initial_codes
                for bit_indices, weight in zip(sampled_indices, weights, strict=True):
                    codes = codes ^ sign_bits[:, bit_indices] * weight
                yield batch.append_column("codes", _to_list_array(codes))

        schema = f"item {dict(items_df.dtypes)['item']}, sides array<bigint>"
        hashed_df = checkpoint(
            items_df.mapInArrow(compute_sign_bits, schema)
        ).mapInArrow(compute_signatures, f"{schema}, codes array<bigint>")
        sketch = F.slice("sides", 1, _SKETCH_WORDS).alias("summary")
        return hashed_df.select("item", sketch, "codes").select(
            "item", "summary", explode("codes").alias("signature")
        )

    def could_match(self, sketch_a: Column, sketch_b: Column) -> Column:
        """Check that the Hamming distance is at most five standard deviations above the mean for a similar pair."""
        expected_distance = _SKETCH_BITS * self._parting_chance
        hamming_distance = sum(
            bit_count(sketch_a[word].bitwiseXOR(sketch_b[word]))
            for word in range(_SKETCH_WORDS)
        )
        return hamming_distance <= expected_distance + 5 * math.sqrt(
            expected_distance * (1 - self._parting_chance)
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
