"""Small synthetic corpora and shared test helpers."""

import random
import re
import zlib
from collections import Counter
from importlib import resources

import duckdb
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns, and names that need quoting.
CLASHING_COLUMNS = (
    *(
        "handle",
        "_handle",
        "place",
        "row",
        "digest",
        "kept",
        "keep",
        "score",
        "size",
        "seed",
        "count",
        "label",
    ),
    *(
        "features",
        "slots",
        "term",
        "n_tokens",
        "held_out",
        "item_id",
        "ids",
        "block",
        "valid",
        "_salt",
        "a.b c",
    ),
)
WORD = re.compile(r"[^ \t-\r]+")
_ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SYLLABLES = (
    "an",
    "ber",
    "ché",
    "do",
    "en",
    "fi",
    "go",
    "hu",
    "il",
    "jo",
    "ka",
    "lo",
    "mü",
    "ne",
    "or",
    "pa",
    "qui",
)


def split_words(text):
    return WORD.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_words(count, seed):
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count, seed):
    """Generate ``count`` synthetic words, grouped into sentences."""
    words = generate_words(count, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def edge_case_rows(first_id=-100):
    """Return (doc_id, text) rows with nulls, blanks, non-ASCII and very long texts, and duplicate rows and keys."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "ÀÉ İ ß 鿽 \U00031350 😀\u00a0a\u2003b\x00c",
    ]
    texts += ["z" * 70_000, generate_prose(30_000, -1)]
    rows = list(enumerate(texts, first_id))
    dup_text = generate_prose(40, -2)
    key = first_id + len(texts)
    return [
        *rows,
        (key, dup_text),
        (key, dup_text),
        (key, generate_prose(40, -3)),
        (None, generate_prose(40, -4)),
        (None, generate_prose(40, -5)),
    ]


def documents(spark, rows):
    """Build a documents DataFrame with some null metadata and extra columns that test for name collisions."""
    rows_with_metadata = [
        (
            doc_id,
            text,
            *((None,) * 3 if i % 7 == 3 else ("en", f"src{i % 3}", len(text or ""))),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    docs = spark.createDataFrame(
        rows_with_metadata,
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    )
    return with_clashing_columns(docs.coalesce(3))


def with_clashing_columns(df):
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_reference_sql(query_name, data_dir):
    """Run a packaged SQL query in DuckDB on the documents and benchmark tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.execute(
            resources.files("inkmask.llm").joinpath(f"{query_name}.sql").read_text()
        ).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
