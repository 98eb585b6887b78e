"""Tests for aggregation along price paths and its partitioning."""

from lotwise.operators import paths
from tests.support.comparison import assert_same_rows


def test_partition_count_scales_with_position_count(spark, monkeypatch):
    monkeypatch.setattr(paths, "_BLOCKS_PER_TASK", 40)
    steps = paths.BLOCK_STEPS
    close_rows = [(f"I{n}", 0, 2.0) for n in range(2)]
    closes = spark.createDataFrame(
        close_rows, "instrument string, step int, closing_price double"
    )
    for num_accounts, expected_partitions in ((50, 5), (200, 20)):
        trade_rows = [
            (account, f"I{n}", 0, account + 1)
            for account in range(num_accounts)
            for n in (account % 2, 2)
        ]
        trades = spark.createDataFrame(
            trade_rows, "account_id long, instrument string, step int, shares long"
        )
        sums = paths.compute_value_by_step(trades, closes, 2 * steps)
        assert sums.rdd.getNumPartitions() == expected_partitions
        assert_same_rows(
            sums,
            [
                (
                    account,
                    start,
                    [2] * steps,
                    [1] * steps,
                    [2.0 * (account + 1)] * steps,
                )
                for account in range(num_accounts)
                for start in (0, steps)
            ],
        )


def test_large_account_is_split_across_partitions_with_identical_sums(
    spark, monkeypatch
):
    steps = 4 * paths.BLOCK_STEPS
    close_rows = [
        (f"I{n}", step, (n + step + 1) / 7)
        for n in range(40)
        for step in range(n, steps, 5)
    ]
    closes = spark.createDataFrame(
        close_rows, "instrument string, step int, closing_price double"
    )
    trade_rows = [(None, f"I{n}", 0, n + 1) for n in range(40)]
    trades = spark.createDataFrame(
        trade_rows, "account_id long, instrument string, step int, shares long"
    )
    baseline = (
        paths.compute_value_by_step(trades, closes, steps)
        .orderBy("block_start")
        .collect()
    )
    assert [(row.account_id, row.held) for row in baseline] == [
        (None, [40] * paths.BLOCK_STEPS)
    ] * 4

    monkeypatch.setattr(paths, "_BLOCKS_PER_TASK", 10)
    sums = paths.compute_value_by_step(trades, closes, steps)
    assert max(map(len, sums.rdd.glom().collect())) == 1
    assert sums.orderBy("block_start").collect() == baseline
