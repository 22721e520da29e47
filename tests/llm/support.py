"""Synthetic test texts and helpers for reading the sample tables."""

import random
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support.compare import collect_sorted_rows
from topupwatch.sources.tables import table_path

# Synthetic texts covering edge cases that can occur in a corpus.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "a\x00b\x1c c\u00a0d\u2028e\x85f",
    "İstanbul STRASSE Straße ΟΔΟΣ e\u0301 \u0301x",
    "汉字没有空格。第二句！🙂🙂 \U0010ffff �",
    "▁marked▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "x" * 3000,
    "la " * 400,
    "same line\nsame line\r\nsame line\n \n \nother",
]


def prose(seed, n_words, sentence_words=9):
    """Generate sentences of synthetic words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstv" for v in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = (
        words[start : start + sentence_words]
        for start in range(0, n_words, sentence_words)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(spark, texts):
    """Create a DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df, *names):
    """Add the named columns, plus one whose name needs quoting, all set to "mine"."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b c")})


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_column(data_dir, table, column):
    """Read a sample table column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def assert_matches_sql(df, query_name, data_dir):
    """Assert that ``df`` matches the reference SQL query on every column the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        statement = (files("topupwatch.llm") / "sql" / f"{query_name}.sql").read_text(
            "utf-8"
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
