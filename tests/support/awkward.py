"""Small synthetic tables dense with edge cases: hot keys, ties, duplicates, nulls, NaN and unusual strings."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.rows import make_arrow_table

QUOTED_INSTRUMENTS = [
    "HOT",
    "HOT",
    "HOT",
    "ŁĄKA",
    'A;"B"',
    "two\nlines",
    "",
    " HOT",
    "\U0001f4c8",
    "Ａ",
]
INSTRUMENTS = [*QUOTED_INSTRUMENTS, "ABROAD", None]
FIRST_DAY, DAYS = date(2025, 8, 20), 160


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every stored table as Parquet. Tables that hold raw file contents are left empty."""
    rng = Random(7)
    tables = {
        "trade_orders": _generate_orders(rng),
        "quotes": _generate_quotes(rng),
        "price_targets": _generate_targets(rng),
        "raw_orders": _generate_order_messages(rng),
        "raw_quotes": _generate_quote_messages(rng),
        "broker_exports": [],
        "quote_workbooks": [],
        "csv_files": [],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _sample_with_outliers(rng: Random, default, *outliers, share: float = 0.08):
    return rng.choice(outliers) if rng.random() < share else default


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_orders(rng: Random) -> list[dict]:
    rows = [{}]
    for _ in range(1200):
        time = datetime(2025, 8, 15, 22) + timedelta(
            days=rng.randrange(DAYS + 10), minutes=30 * rng.randrange(4)
        )
        time = _sample_with_outliers(
            rng,
            time,
            time + timedelta(microseconds=1500),
            time - timedelta(days=400),
            share=0.03,
        )
        account_id = _sample_with_outliers(rng, rng.randrange(2, 40), 1, share=0.4)
        filled_quantity = _sample_with_outliers(rng, rng.randrange(1, 9) * 5, 0, -5)
        rows.append(
            {
                "account_id": account_id,
                "instrument": rng.choice(INSTRUMENTS),
                "order_side": _sample_with_outliers(
                    rng,
                    "Buy",
                    "Sell",
                    "Sell",
                    "Sell",
                    "BUY",
                    share=0.6 if account_id < 9 else 0.2,
                ),
                "quantity": _sample_with_outliers(rng, filled_quantity, 0, 100),
                "filled_quantity": filled_quantity,
                "price": _sample_with_outliers(
                    rng, rng.randrange(8000, 14000) / 1000, None, 0.0, -1.0
                ),
                "commission": _sample_with_outliers(
                    rng, rng.randrange(5000, 9000) / 1000, 0.0
                ),
                "status": _sample_with_outliers(
                    rng,
                    "Filled",
                    "PartiallyFilled",
                    "Pending",
                    "Cancelled",
                    "filled",
                    share=0.25,
                ),
                "submission_time": time,
                "currency": _sample_with_outliers(rng, "PLN", None, "EUR", ""),
                "exchange": _sample_with_outliers(rng, "MAIN", None),
                "loaded_at": time
                + timedelta(
                    hours=_sample_with_outliers(rng, 5, 72, 73, 900, -200, share=0.3)
                ),
            }
        )
    rows += [
        {"account_id": 50 + n, "price": price}
        for n, price in enumerate([math.nan, math.inf, -math.inf])
    ]
    return _add_duplicates(rng, rows)


def _generate_quotes(rng: Random) -> list[dict]:
    rows = [{}]
    for index, instrument in enumerate(dict.fromkeys(QUOTED_INSTRUMENTS)):
        price = 10.0
        for offset in range(6 * index, DAYS - 9 * (index % 3)):
            day = FIRST_DAY + timedelta(days=offset)
            price = (
                max(1.0, price + rng.choice([-0.25, 0, 0.25]))
                if instrument != "ŁĄKA"
                else price
            )
            for _ in range(
                0
                if day.weekday() > 4
                else _sample_with_outliers(rng, 1, 0, 2, 3, share=0.2)
            ):
                rows.append(
                    {
                        "quote_date": _sample_with_outliers(rng, day, None, share=0.02),
                        "instrument": _sample_with_outliers(
                            rng, instrument, None, share=0.02
                        ),
                        "closing_price": _sample_with_outliers(
                            rng, price, 0.0, -2.0, math.inf, price * (1 + index % 2 / 2)
                        ),
                        "opening_price": price,
                        "max_price": _sample_with_outliers(rng, price + 1, price - 2),
                        "min_price": price - 0.5,
                        "volume": _sample_with_outliers(rng, rng.randrange(1, 90), 0),
                    }
                )
    return _add_duplicates(rng, rows)


def _generate_targets(rng: Random) -> list[dict]:
    rows = [
        {
            "instrument": rng.choice(INSTRUMENTS),
            "upside": _sample_with_outliers(
                rng, rng.randrange(32, 56) / 4, None, 0.0, -3.0, math.nan, math.inf
            ),
            "created_by": _sample_with_outliers(
                rng,
                f"desk {rng.randrange(16)}",
                "busy desk",
                "busy desk",
                None,
                share=0.4,
            ),
            "created_at": _sample_with_outliers(
                rng, FIRST_DAY + timedelta(days=rng.randrange(-5, DAYS + 5)), None
            ),
        }
        for _ in range(500)
    ]
    return _add_duplicates(rng, rows)


def _generate_order_messages(rng: Random) -> list[dict]:
    edge_cases = {
        "status": [
            "PRZYJĘTE",
            " anulowane\t",
            "Zamknięte\xa0",
            "Odrzucone",
            "Wygasłe",
            "",
            None,
        ],
        "instrument_symbol": ["", None, ' A;"B" ', "two\r\nlines"],
        "side": [" s ", "S", "B", None],
        "quantity": [
            "+10",
            "007",
            "-3",
            "1.5",
            "1 000",
            "9223372036854775808",
            "١",
            None,
        ],
        "filled_quantity": ["0", "\u20035\n", "", "1,0"],
        "price_limit": [
            "1e1",
            ",5",
            "5.",
            " 10 ",
            "1d",
            "0x1p3",
            "NaN",
            "1e999",
            " ",
            "",
            None,
        ],
        "activation_limit": [" ", "9", None],
        "order_date": [
            "1.4.2025 5:9:1",
            "26.10.2025 02:30:00",
            "30.03.2025 02:30:00",
            "31.02.2025 10:00:00",
            None,
        ],
    }
    return _generate_messages(rng, 400, edge_cases, 0.2)


def _generate_quote_messages(rng: Random) -> list[dict]:
    edge_cases = {
        "quote_date": ["2025-09-01", "2026-03-02", "2025-02-30", "2025-9-1", "", None],
        "instrument": ["HOT", "HOT", "", None],
        "closing_price": ["0", "-1.5e1", ".5", "1,5", " 1", "inf", None],
        "volume": ["+7", "1.0", "-"],
        "turnover": ["2E3", "b/d"],
    }
    return _generate_messages(rng, 300, edge_cases, 0.3)


def _generate_messages(
    rng: Random, count: int, edge_cases: dict[str, list], share: float
) -> list[dict]:
    rows = [
        {
            "message_id": n,
            **{
                name: rng.choice(values)
                for name, values in edge_cases.items()
                if rng.random() < share
            },
        }
        for n in range(count)
    ]
    return _add_duplicates(rng, rows)
