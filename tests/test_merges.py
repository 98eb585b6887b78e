"""Tests that merges produce the same table regardless of batching, retries or interrupted writes."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lotwise.operators.profit import ACCOUNT_KEYS, profit_report
from lotwise.plans.merges import OrderBook, PeriodReport, QuoteHistory
from lotwise.queries import upkeep_sql
from lotwise.sources.tables import read_orders, read_table
from tests.support.comparison import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("kind", "stored", "feed", "sql"),
    [
        (OrderBook, "trade_orders", "raw_orders", upkeep_sql.ORDER_BOOK_UPSERT),
        (QuoteHistory, "quotes", "raw_quotes", upkeep_sql.QUOTE_HISTORY_UPSERT),
    ],
    ids=["orders", "quotes"],
)
def test_upsert_handles_overlapping_out_of_order_and_interrupted_batches(
    spark, awkward_dir, out, kind, stored, feed, sql
):
    messages = read_table(spark, awkward_dir, feed)
    newer_batch = messages.filter(col("message_id") >= 150)
    older_batch = messages.filter(col("message_id") < 200)
    target = kind(spark, out)
    target.start(read_table(spark, awkward_dir, stored))

    target.merge(newer_batch)
    Path(target.table.path, "0000000001-changes", "_SUCCESS").unlink()
    assert_same_rows(target.read().select("action").distinct(), [("kept",)])
    target.merge(newer_batch)
    target.merge(older_batch)

    assert_same_table(target.read(), run_sql(awkward_dir, sql))
    rejected_ids = collect_rows(target.rejects.read().select("message_id"))
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


def test_restatement_is_idempotent_and_matches_full_recomputation(
    spark, awkward_dir, out
):
    orders = read_orders(spark, awkward_dir)
    report = PeriodReport(spark, out, datetime(2025, 12, 1), datetime(2025, 12, 2))
    report.close(orders)
    first_run_rows = collect_rows(report.restate(orders))
    second_run_df = report.restate(orders)

    assert len(first_run_rows) > 0
    assert_same_rows(
        second_run_df.select("old_net_profit"),
        collect_rows(second_run_df.select("new_net_profit")),
    )
    period_orders = orders.filter("submission_time < TIMESTAMP_NTZ '2025-12-01'")
    assert_same_rows(
        report.read(), collect_rows(profit_report(period_orders, ACCOUNT_KEYS))
    )
