"""Helpers for building small test tables and comparing results as multisets of rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from kinfold.definitions import get_sql_definition
from kinfold.sources import versions
from kinfold.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_rows(path, table, rows):
    """Write tuples as a Parquet file with the schema of a stored table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, **rows):
    """Write every stored table to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(f"{folder}/{table}.parquet", table, rows.get(table, []))
    return str(folder)


def person(lname, street="ul. Śląska 1", fname="Łucja", postcode="90001"):
    """Return a synthetic identity tuple (name and address)."""
    return fname, lname, street, "Łódź", "łódzkie", postcode


def make_a_transaction(
    custid,
    price,
    quantity=1,
    kind="PUR",
    transid=1,
    day=date(2023, 1, 1),
    received=None,
    returnid=None,
):
    """Build a shop A transaction row. It includes a discount, which spend calculations must ignore."""
    date_str = day.strftime("%y%m%d")
    return (
        transid,
        kind,
        date_str,
        custid,
        "P1",
        quantity,
        Decimal(price),
        "10",
        returnid,
        "",
        received or day,
    )


def make_b_transaction(
    custid, price, quantity=1, transid=1, day=date(2023, 1, 1), received=None
):
    """Build a shop B transaction row."""
    return (
        transid,
        "P1",
        Decimal(price),
        quantity,
        day.isoformat(),
        custid,
        received or day,
    )


def make_archive_rows(
    records, file_name="delivery.dat", received=date(2024, 1, 31), first_line_id=1
):
    """Convert raw records to rows of an archived feed."""
    return [
        (line_id, file_name, received, raw)
        for line_id, raw in enumerate(records, first_line_id)
    ]


def format_fixed_width(layout, *values):
    """Format values as a fixed-width record."""
    cells = ("" if value is None else str(value) for value in values)
    return "".join(
        (cell.ljust if field.is_text else cell.rjust)(field.width)[: field.width]
        for field, cell in zip(layout.fields, cells)
    )


def encode_ebcdic(text):
    """Encode text as the income source does: ISO-8859-2 bytes mapped to EBCDIC (cp037)."""
    return text.encode("iso-8859-2", "replace").decode("latin-1").encode("cp037")


def to_multiset(rows):
    """Count occurrences of each row in a DataFrame or iterable, rounding floats to ten significant digits."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{cell:.10g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(paths):
    """Return the total row count of the Parquet files in ``paths``, ignoring other files."""
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.suffix == ".parquet"
    )


@contextmanager
def planned_scans():
    """Record ``(paths, row_count)`` for each Parquet scan in the query plans of the block's writes and actions."""
    scans = []

    def record_scans(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    paths = [
                        Path(unquote(urlparse(uri).path))
                        for uri in leaf.relation().inputFiles()
                    ]
                    scans.append((paths, count_parquet_rows(paths)))
            return action(instance, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrameWriter, "parquet"),
        (DataFrame, "collect"),
        (DataFrame, "count"),
        (DataFrame, "isEmpty"),
    ]
    with ExitStack() as patches:
        for cls, name in actions:
            patches.enter_context(
                mock.patch.object(cls, name, record_scans(getattr(cls, name)))
            )
        yield scans


def run_parallel_subtests(subtests, check, names):
    """Run one subtest per name concurrently, since a single job on small tables leaves most cores idle."""
    with ThreadPoolExecutor(8) as pool:
        for name, future in [(name, pool.submit(check, name)) for name in names]:
            with subtests.test(name):
                future.result()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_definition(data_dir, name):
    """Run the named SQL definition and return its rows."""
    return run_sql(data_dir, get_sql_definition(name))[1]


def assert_matches_definition(result, data_dir, name):
    """Check a result's columns and rows against its SQL definition."""
    columns, rows = run_sql(data_dir, get_sql_definition(name))
    assert result.columns == columns
    assert to_multiset(result) == to_multiset(rows)


@contextmanager
def stop_before_publishing(after=0):
    """Simulate a crash between writing and publishing a version, and assert that the block fails.

    The first ``after`` versions are published normally.
    """
    publish = versions.make_marker
    allowed_publishes = iter(range(after))

    def publish_or_fail(*args):
        if next(allowed_publishes, None) is None:
            raise RuntimeError("stopped by the test")
        publish(*args)

    with mock.patch.object(versions, "make_marker", publish_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield
