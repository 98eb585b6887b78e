"""Tests that each streaming job produces the same result as batch processing despite restarts and crashes."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwise.queries import profit_sql
from lotwise.queries.common_sql import FILLS_CTE
from lotwise.sources.exports import stream_export_files
from lotwise.sources.tables import stream_table
from lotwise.storage.tables import AppendTable
from lotwise.streaming.bursts import TradingBurstStream
from lotwise.streaming.exports import ExportIngestStream
from lotwise.streaming.job import await_all
from lotwise.streaming.order_state import OrderStateStream
from lotwise.streaming.profit import ProfitReportStream
from lotwise.streaming.targets import LiveUpsideStream, TargetAlertStream
from lotwise.streaming.turnover import DailyTurnoverStream
from tests.support.comparison import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
)
from tests.support.rows import (
    make_arrow_table,
    make_export,
    make_order_line,
    table,
    write_files,
)

NOON = datetime(2025, 1, 15, 12)


def day(offset):
    return NOON.date() + timedelta(days=offset)


def split_into_thirds(arrow_table):
    size = arrow_table.num_rows // 3 + 1
    return [
        arrow_table.slice(start, size) for start in range(0, arrow_table.num_rows, size)
    ]


def make_batches(table_name, *batches):
    return [make_arrow_table(table_name, rows) for rows in batches]


@pytest.fixture
def run(spark, configure, tmp_path):
    """Return a function that runs a streaming job once per input batch.

    Before each restart, the previous checkpoint commit is deleted to simulate a crash after the output was written.
    """
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.streaming.noDataMicroBatches.enabled", False)

    def run_job(job, *static_dfs, **inputs):
        for batch_id, batches in enumerate(zip(*inputs.values(), strict=True)):
            for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
                for name in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
                    (commits_dir / name).unlink(missing_ok=True)
            for name, batch in zip(inputs, batches, strict=True):
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(batch, tmp_path / name / f"{batch_id}.parquet")
            await_all(
                job.start(
                    *(
                        stream_table(spark, str(tmp_path / name), name)
                        for name in inputs
                    ),
                    *static_dfs,
                )
            )
        return job

    return run_job


def test_profit_report_and_totals_match_batch_sql(spark, run, awkward_dir, out):
    job = run(
        ProfitReportStream(spark, out),
        trade_orders=split_into_thirds(
            pq.read_table(f"{awkward_dir}/trade_orders.parquet")
        ),
    )
    assert_same_table(job.read(), run_sql(awkward_dir, profit_sql.PROFIT_REPORT))
    assert_same_table(
        job.totals.read(), run_sql(awkward_dir, profit_sql.PORTFOLIO_SUMMARY)
    )


def test_export_ingest_deduplicates_deliveries(spark, run, out):
    # Synthetic exports, one of them intentionally malformed.
    valid = make_export(make_order_line(), make_order_line(status="Anulowane"))
    malformed = make_export("footer")
    batches = [
        [(9, 1, valid), (8, 1, valid), (7, 1, malformed)],
        [(1, 1, valid), (2, 1, malformed), (3, 2, valid), (4, 3, b"")],
    ]
    files = (
        [
            {"export_id": n, "account_id": account_id, "content": data}
            for n, account_id, data in batch
        ]
        for batch in batches
    )
    job = run(
        ExportIngestStream(spark, out),
        broker_exports=make_batches("broker_exports", *files),
    )
    time = datetime(2025, 1, 15, 9)
    assert_same_rows(
        job.read(),
        [
            (1, 5, 2, 1, 2, 10, time),
            (2, 1, 1, 0, 2, 10, time),
            (3, 1, 1, 1, 0, 0, None),
        ],
    )
    assert_same_rows(
        job.refused.read().select("export_id", "verdict"), [(7, "shape"), (4, "header")]
    )


def test_export_ingest_streams_csv_files_from_directory(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in",
        dict.fromkeys(
            ["a.csv", "b.csv", "account_id=4/a.csv"], make_export(make_order_line())
        ),
    )
    job = ExportIngestStream(spark, out)
    await_all(job.start(stream_export_files(spark, input_dir)))
    assert_same_rows(
        job.read().select("account_id", "files", "deliveries", "orders"),
        [(None, 2, 1, 1), (4, 1, 1, 1)],
    )


def test_out_of_order_message_does_not_overwrite_newer_state(spark, run, out):
    filled = {"message_id": 5}
    invalid = {"message_id": 6, "status": "?"}
    pending = {"message_id": 2, "status": "Przyjęte", "filled_quantity": "0"}
    zero_price = [
        {"message_id": n, "price_limit": price, "instrument_symbol": ""}
        for n, price in ((7, "-0"), (8, "0"))
    ]
    batches = make_batches(
        "raw_orders",
        [filled, filled, invalid, zero_price[0]],
        [pending, filled, invalid, zero_price[1]],
    )
    job = run(OrderStateStream(spark, out), raw_orders=batches)
    assert_same_rows(
        job.read().select(
            "instrument",
            "last_message_id",
            "status",
            "filled_quantity",
            "first_status",
            "messages",
        ),
        [("ALFA", 5, "Filled", 10, "Pending", 2), (None, 8, "Filled", 10, "Filled", 2)],
    )
    assert_same_rows(
        job.rejects.read().select("message_id", "first_error"), [(6, "status")]
    )


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_turnover_aggregates_on_time_fills_and_quarantines_late_fills(
    spark, run, awkward_dir, out, order
):
    orders = pq.read_table(f"{awkward_dir}/trade_orders.parquet").sort_by(
        [("loaded_at", order)]
    )
    job = run(DailyTurnoverStream(spark, out), trade_orders=split_into_thirds(orders))
    is_late = "loaded_at > submission_time + INTERVAL 72 HOUR"
    totals_sql = f"SELECT instrument, fill_date, count(*), sum(worth) FROM priced_fills WHERE NOT {is_late} GROUP BY ALL"
    assert_same_rows(
        job.read().drop("bought", "sold"),
        collect_rows(run_sql(awkward_dir, f"WITH {FILLS_CTE} {totals_sql}")),
    )
    expected_late_fills = run_sql(
        awkward_dir, f"WITH {FILLS_CTE} SELECT row_id FROM priced_fills WHERE {is_late}"
    )
    assert_same_table(job.late_fills.read().select("row_id"), expected_late_fills)


def test_live_upside_applies_corrections_and_ignores_stale_quotes(spark, run, out):
    first_batch = [
        {"quote_id": 1, "closing_price": 99.0},
        {"quote_id": 2, "instrument": "BETA", "closing_price": 11.0},
    ]
    second_batch = [
        {"quote_id": 3},
        {"quote_id": 4, "closing_price": 0.0},
        {
            "quote_id": 5,
            "instrument": "BETA",
            "quote_date": day(-1),
            "closing_price": 1.0,
        },
    ]
    targets = [
        {},
        {"created_at": day(-30), "upside": 50.0},
        {"instrument": "BETA"},
        {"instrument": "ABROAD"},
    ]
    batches = make_batches("quotes", first_batch, second_batch)
    upside_df = run(
        LiveUpsideStream(spark, out),
        table(spark, "price_targets", targets),
        quotes=batches,
    ).read()
    expected = [("ALFA", 10.0, 93.0), ("BETA", 11.0, 8.0)]
    assert_same_rows(
        upside_df.select("instrument", "actual_price", "net_profit"), expected
    )


def test_alerts_are_emitted_once_regardless_of_arrival_order(spark, run, out):
    early_target = {"upside": 11.0, "created_at": day(0)}
    late_target = {"upside": 9.0, "created_at": day(1)}
    quotes = [
        {"quote_id": offset, "quote_date": day(offset)} for offset in (0, 30, 31, 1)
    ]
    quotes.append({"quote_id": 2, "quote_date": day(2), "volume": 0})
    quotes.append(
        {"quote_id": 3, "quote_date": day(3), "min_price": 0.0, "max_price": 9.0}
    )
    job = run(
        TargetAlertStream(spark, out),
        quotes=make_batches("quotes", quotes[:3], quotes[3:]),
        price_targets=make_batches(
            "price_targets",
            [early_target],
            [
                early_target,
                late_target,
                {**early_target, "created_by": None},
                {"upside": 11.1},
            ],
        ),
    )
    assert_same_rows(
        job.read().select("upside", "quote_id"),
        [(11.0, 1), (11.0, 30), (9.0, 30), (9.0, 31), (9.0, 3)],
    )


def test_alert_join_handles_skewed_price_bands_without_broadcast(
    spark, run, out, monkeypatch, capsys
):
    original_append = AppendTable.append

    def explain_and_append(self, df, version):
        df.explain()
        original_append(self, df, version)

    monkeypatch.setattr(AppendTable, "append", explain_and_append)
    skewed_targets = [
        {"upside": 11.0, "created_by": f"author {n}", "created_at": day(0)}
        for n in range(1500)
    ]
    sparse_target = {"upside": 9.0, "created_by": "lone", "created_at": day(0)}
    narrow_quote = {"quote_id": 1, "quote_date": day(1)}
    wide_quote = {"quote_id": 2, "quote_date": day(2), "min_price": 1.0}
    job = run(
        TargetAlertStream(spark, out),
        quotes=make_batches("quotes", [narrow_quote], [wide_quote]),
        price_targets=make_batches("price_targets", skewed_targets, [sparse_target]),
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    expected = [
        (target["created_by"], quote_id)
        for target in [*skewed_targets, sparse_target]
        for quote_id in (1, 2)
    ]
    assert_same_rows(job.read().select("created_by", "quote_id"), expected)


def test_late_order_merges_two_bursts(spark, run, out):
    def make_orders(*entries):
        return [
            {
                "submission_time": NOON + timedelta(minutes=offset),
                "instrument": instrument,
            }
            for offset, instrument in entries
        ]

    batches = make_batches(
        "trade_orders",
        make_orders((0, "A"), (60, "B"), (60, "B"), (200, None), (900, "A")),
        make_orders((30, "A"), (230.001, "C")),
        [
            *make_orders((-30, "D")),
            {"account_id": 2, "status": "Pending", "submission_time": NOON},
        ],
    )
    expected_bursts = [
        (1, -30, 60, 5, 5, 3),
        (1, 200, 200, 1, 1, 0),
        (1, 230.001, 230.001, 1, 1, 1),
        (1, 900, 900, 1, 1, 1),
    ]
    assert_same_rows(
        run(TradingBurstStream(spark, out), trade_orders=batches).read(),
        [
            (
                account_id,
                NOON + timedelta(minutes=start),
                NOON + timedelta(minutes=end),
                *counts,
            )
            for account_id, start, end, *counts in [
                *expected_bursts,
                (2, 0, 0, 1, 0, 1),
            ]
        ],
    )


def test_burst_longer_than_partition_period_is_extended(spark, run, out):
    def make_orders(start, stop):
        times = (NOON + timedelta(minutes=30 * step) for step in range(start, stop))
        return [{"submission_time": time, "instrument": f"{time:%A}"} for time in times]

    job = run(
        TradingBurstStream(spark, out),
        trade_orders=make_batches(
            "trade_orders", make_orders(0, 2500), make_orders(2500, 2501)
        ),
    )
    assert_same_rows(
        job.read(), [(1, NOON, NOON + timedelta(minutes=75_000), 2501, 2501, 7)]
    )


# Each case has two single-row batches per input that map to different partitions. The exports are synthetic.
UNRELATED_BATCHES = [
    (ProfitReportStream, {"trade_orders": [{"account_id": 1}, {"account_id": 2}]}),
    (
        TradingBurstStream,
        {"trade_orders": [{}, {"submission_time": NOON + timedelta(days=200)}]},
    ),
    (
        ExportIngestStream,
        {
            "broker_exports": [
                {"content": make_export()},
                {"account_id": 2, "content": b""},
            ]
        },
    ),
    (
        TargetAlertStream,
        {
            "quotes": [{}, {"quote_date": day(200)}],
            "price_targets": [
                {"upside": 10.0},
                {"upside": 10.0, "created_at": day(199)},
            ],
        },
    ),
]


@pytest.mark.parametrize(("job_type", "inputs"), UNRELATED_BATCHES)
def test_micro_batch_prunes_unrelated_partitions(
    spark, configure, tmp_path, out, job_type, inputs
):
    configure("spark.sql.shuffle.partitions", 2)
    job, original_contents = job_type(spark, out), {}
    for batch_id in range(2):
        # Corrupt the existing partition files so that the batch fails if it reads any of them.
        for file in Path(out).glob("*/*/_partition=*/*.parquet"):
            original_contents[file] = file.read_bytes()
            file.write_bytes(b"spoiled")
        for name, rows in inputs.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, [rows[batch_id]]),
                tmp_path / name / f"{batch_id}.parquet",
            )
        await_all(
            job.start(
                *(stream_table(spark, str(tmp_path / name), name) for name in inputs)
            )
        )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and job.read().count() == 2
