"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "start",
    "id",
    "label",
    "spans",
    "score",
    "copies",
    "shard",
    "_salt",
    "_part",
    "_key_0",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate multi-line text from sentences of synthetic words, some containing non-ASCII letters."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tu", "ßa", "no", "ve", "zi", "ñu"]

    def generate_word() -> str:
        word = "".join(
            syllables[int(digit)] for digit in str(int(vocabulary ** rng.random()))
        )
        return word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, blanks, a very long text, duplicate rows and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_prose(901, 90)),
        (9004, generate_prose(902, 30_000)),
        (9005, generate_prose(903, 100)),
        (9005, generate_prose(903, 100)),
        (9006, generate_prose(904, 80)),
        (9006, generate_prose(905, 80)),
        (9007, "x" * 3000),
        (9008, "ÉCOLE École école K İ 😀\x00 a b c"),
        (-7, "one"),
    ]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build_row(doc_id, text, *source):
        variant = (doc_id or 0) % 4
        source = source[0] if source else [None, "web", "books", "ünï"][variant]
        return (
            doc_id,
            text,
            ["en", "de", None, "fr"][variant],
            source,
            None if text is None else len(text),
        )

    return to_arrow_table([build_row(*row) for row in rows], DOCUMENTS_SCHEMA)


def to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_documents_df(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame from `table(rows)`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    documents = table(rows)
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    return spark.createDataFrame(documents).coalesce(3)


def write_tables(data_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_stored_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def run_sql(data_dir: str, sql: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_native_plan(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan), plan
