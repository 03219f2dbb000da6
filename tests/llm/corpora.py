"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from functools import reduce

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from kinfold.definitions import get_sql_definition
from tests.support import to_multiset

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "Żółć \xa0  naïve\r\n漢字 😀\x00 end\x0b",
    "\n\nA b\n\n",
]

POLISH_TEXT = (
    "Rano nad rzeką unosiła się mgła, a rybacy czekali na pierwszy prom. W miasteczku otwarto już piekarnię, "
    "z której pachniało świeżym chlebem. Dzieci szły do szkoły przez stary rynek i rozmawiały o wycieczce w góry. "
    "Nauczycielka obiecała, że pogoda się poprawi, ale nikt nie zabrał parasola. Po południu wyszło słońce, więc "
    "mieszkańcy usiedli na ławkach pod lipami i długo opowiadali sobie nowiny."
)

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row fields id mark key group amount draw before cell size digest exact near _key_hash".split()


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Build a documents DataFrame. IDs are sequential from 0 unless ``ids`` is given."""
    columns = [
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["src0"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=DOCUMENT_SCHEMA)
    ).coalesce(2)


def with_conflicting_columns(df, *output_columns):
    """Add placeholder columns whose names collide with an operator's internal and output columns."""
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        }
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that the input columns that collide with internal column names are unchanged."""
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def generate_text(
    n_words,
    seed=0,
    syllables="an er in on re th ti st ou le ma ko",
    function_words="the of and to",
):
    """Generate random text in a synthetic language, with little repetition."""
    rng, syllables, function_words = (
        random.Random(seed),
        syllables.split(),
        function_words.split(),
    )
    return " ".join(
        (
            rng.choice(function_words)
            if position % 4 == 0
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for position in range(n_words)
    )


def tokenize(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def spark_xxhash64(*values):
    """Reproduce Spark's xxhash64: each value is hashed with the previous hash as its seed, and the result is signed."""
    unsigned = reduce(
        lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def load_texts(data_dir):
    """Load a dataset's texts, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_sql(job, spark, data_dir):
    """Assert that a job's columns and rows match the SQL definition of the same name, run in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        cursor = connection.execute(get_sql_definition(job.__name__))
        expected_columns = [column[0] for column in cursor.description]
        expected_rows = cursor.fetchall()
    result_df = job(spark, data_dir)
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)
