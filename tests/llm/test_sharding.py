"""Tests for the Hilbert curve, shard invariants and shard pruning."""

import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string

from lotwise.llm.queries import shard_assignment
from lotwise.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_stats,
    write_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_report_has_balanced_shards_and_contiguous_slots_regardless_of_partitioning(
    spark, small_dir, tmp_path, configure
):
    rows = [
        *read_stored_rows(small_dir),
        *edge_case_rows(),
        *((n, "copy", "hot") for n in range(5000, 5200)),
    ]
    data_dir = write_tables(tmp_path, documents=table(rows))
    report_df = shard_assignment(spark, data_dir)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    ]
    assert_same_rows(report_df.drop("shard", "slot"), expected)
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_rows(report_df.select("shard", "slot"))):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(40)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots) for slots in slots_by_shard.values()} == {
        len(rows) // 40,
        len(rows) // 40 + 1,
    }
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(shard_assignment(spark, data_dir), collect_rows(report_df))


def test_filter_on_either_dimension_prunes_most_shards(spark, out):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "id div 64 AS y"
    )
    dimensions = {"x": col("x"), "y": format_string("%02d", "y")}
    sharded_df = assign_hilbert_shards(grid_df, list(dimensions.values()), shards=16)
    shard_stats = compute_shard_stats(sharded_df, dimensions).collect()
    assert sum(stats.x.low <= 20 <= stats.x.high for stats in shard_stats) == 4
    assert sum(stats.y.low <= "50" <= stats.y.high for stats in shard_stats) == 4
    write_shards(sharded_df, out)
    files = list(Path(out).glob("shard=*/*.parquet"))
    assert len(files) == 16 and all(
        pq.read_table(file)["slot"].to_pylist() == list(range(256)) for file in files
    )


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, configure, out):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        spark.range(4000).selectExpr("id % 2 AS shard", "(3999 - id) div 2 AS slot"),
        out,
    )
    for shard in range(2):
        files = sorted(Path(out).glob(f"shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) >= 4 and slots == list(range(2000))


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None)]])
def test_preserves_columns_with_fewer_rows_than_shards(spark, rows):
    docs_df = make_documents_df(spark, rows)
    sharded_df = assign_hilbert_shards(
        docs_df, [col("source"), col("n_chars")], shards=40
    )
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert_same_rows(
        sharded_df.select("key", "shard", "slot"),
        [("extra", 0, 0), ("extra", 20, 0)][: len(rows)],
    )
