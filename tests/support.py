"""Helpers for building small test inputs and comparing results."""

import io
import itertools
import math
import traceback
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logstrata import schemas
from logstrata.sources.tables import summary_frame

# A Monday.
START_TIME = datetime(2024, 3, 4)


def time_at(seconds: float = 0, **kwargs: float) -> datetime:
    """Return ``START_TIME`` plus an offset given as ``timedelta`` arguments."""
    return START_TIME + timedelta(seconds=seconds, **kwargs)


def make_log_line(
    client: str = "10.0.0.1",
    time: datetime | str = START_TIME,
    method: str = "GET",
    url: str = "/",
    status: int | str = 200,
    size: int | str = 1024,
    referer: str = "-",
    agent: str = "Browser/1.0",
) -> str:
    """Build a synthetic line in the combined log format."""
    timestamp = time if isinstance(time, str) else f"{time:%d/%b/%Y:%H:%M:%S} +0000"
    return f'{client} - - [{timestamp}] "{method} {url} HTTP/1.1" {status} {size} "{referer}" "{agent}"'


def make_request(
    client: str | None = "10.0.0.1", time: datetime | None = START_TIME, **fields
) -> dict:
    """Build a synthetic cleansed request row without a ``row_id``."""
    defaults = {
        "method": "GET",
        "request": "/",
        "status_code": 200,
        "size_in_kb": 1.0,
        "referer": "NA",
        "user_agent": "Browser/1.0",
        "referer_present": "N",
    }
    return {"client_ip": client, "datetime": time} | defaults | fields


def add_row_numbers(rows: Iterable[dict], column: str = "row_id") -> list[dict]:
    """Add each row's zero-based index as ``column``, preserving any existing value."""
    return [{column: index} | row for index, row in enumerate(rows)]


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_requests_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, add_row_numbers(rows), schemas.CLEANSED_REQUESTS)


def make_access_line_rows(lines: Iterable[str]) -> list[dict]:
    """Convert log lines to ``access_lines`` rows with arrival times one second apart."""
    rows = (
        {"server": "web00", "arrived_at": time_at(i), "value": line}
        for i, line in enumerate(lines)
    )
    return add_row_numbers(rows, "line_id")


def make_access_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return frame(spark, make_access_line_rows(lines), schemas.ACCESS_LINES)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Evaluate a column expression and return a mapping from each input value to its result."""
    df = summary_frame(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(1)
    return dict(df.select("value", expression(df.value)).collect())


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _order(row: Sequence) -> list:
    """Return a sort key that compares floats last, since they may have rounding differences."""
    floats_last = sorted(enumerate(row), key=lambda item: isinstance(item[1], float))
    return [(index, value is None, value) for index, value in floats_last]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows equal ``expected``, ignoring order and float rounding differences."""
    actual_rows = collect_sorted_tuples(result)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row)
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_rows_equal(actual, collect_sorted_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_data_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


class Stopped(Exception):
    """Raised to simulate a run being killed."""


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Raise ``Stopped`` in place of the n-th call to a method and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in "".join(traceback.format_exception(exc_info.value))
