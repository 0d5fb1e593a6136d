"""Test helpers for building small tables and comparing rows."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail.schemas import INPUT_SCHEMAS, to_ddl


def create_arrow_table(
    schema: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def create_dataframe(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def append_input_file(data_dir: Path, table: str, rows: Iterable) -> None:
    """Atomically add a file to an input table so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_arriving"
    pq.write_table(create_arrow_table(INPUT_SCHEMAS[table], rows), temp_path)
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return [
        tuple(row.values())
        for row in sorted(rows, key=lambda row: _sort_key(row.values()))
    ]


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _sort_key(values: Iterable) -> tuple:
    """Return a sort key that orders nulls first and NaN last."""
    return tuple(
        (2, 0) if _is_nan(value) else (value is not None, value) for value in values
    )


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = [
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    ]
    exact_columns = [name for name in actual[0] if name not in float_columns]

    def row_sort_key(row: dict) -> tuple:
        return _sort_key(row[name] for name in exact_columns + float_columns)

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        for name in actual[0]:
            if _is_nan(expected_row[name]):
                is_match = _is_nan(actual_row[name])
            elif name in float_columns and None not in (
                actual_row[name],
                expected_row[name],
            ):
                is_match = math.isclose(
                    actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                )
            else:
                is_match = actual_row[name] == expected_row[name]
            assert is_match, f"{name} differs: {actual_row} is not {expected_row}"
