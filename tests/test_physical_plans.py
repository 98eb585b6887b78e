"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from lotwise.operators import orders, profit, targets, upside
from lotwise.operators.lots import running_average_cost
from lotwise.sources.exports import audit_exports
from lotwise.sources.tables import read_orders, read_quotes, read_table, read_targets
from tests.support.rows import table


@pytest.fixture
def plan(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_plan_text(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_profit_report_uses_one_shuffle_with_partial_aggregation_and_pruned_scan(
    spark, small_dir, plan
):
    plan_text = plan(
        profit.profit_report(read_orders(spark, small_dir), profit.ACCOUNT_KEYS)
    )
    assert (
        count_shuffles(plan_text) == 1
        and "partial_sum" in plan_text
        and "SortAggregate" not in plan_text
    )
    assert "PushedFilters: [In(status, [Filled,PartiallyFilled])]" in plan_text
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert set(scanned_columns) == {"account_id", *profit.REPORT_INPUT_COLUMNS}


def test_orders_are_parsed_once_in_jvm_without_shuffle(spark, small_dir, plan):
    plan_text = plan(
        orders.normalize_orders(read_table(spark, small_dir, "raw_orders"))
    )
    assert count_shuffles(plan_text) == 0 and "Python" not in plan_text
    assert (
        plan_text.count("regexp_replace(order_date")
        == plan_text.count("translate(trim(status")
        == 1
    )


def test_exports_are_decoded_once_in_jvm(spark, small_dir, plan):
    plan_text = plan(audit_exports(read_table(spark, small_dir, "broker_exports")))
    assert "Python" not in plan_text and "Arrow" not in plan_text
    assert (
        plan_text.count("tryValidateUTF8String")
        == plan_text.count("translate(line")
        == 1
    )


def test_running_aggregates_share_one_shuffle_and_one_sort(spark, small_dir, plan):
    plan_text = plan(running_average_cost(read_orders(spark, small_dir)))
    assert count_shuffles(plan_text) == 1 and plan_text.count("Sort [") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan):
    plan_text = plan(
        targets.rank_targets_by_profit(
            read_targets(spark, small_dir), read_quotes(spark, small_dir)
        )
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_unbounded_inputs_are_not_forced_into_broadcast_joins(
    spark, small_dir, plan, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = read_targets(spark, small_dir), read_quotes(spark, small_dir)
    queries = (
        upside.upside_report,
        targets.upside_history,
        targets.upside_at_publication,
        targets.consensus_targets,
    )
    for query in queries:
        assert not re.search("Broadcast|CartesianProduct", plan(query(*inputs)))


def test_targets_exploded_by_date_are_not_broadcast_despite_small_size_estimate(
    spark, plan, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    plan_text = plan(
        targets.upside_history(
            table(spark, "price_targets", [{}]), table(spark, "quotes", [{}])
        )
    )
    assert "SortMergeJoin" in plan_text and "Broadcast" not in plan_text
