"""Apply a Python function to the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: Output is handed over after so many rows or bytes of binary and string values.
ROWS, BYTES = 20_000, 8_000_000


def map_rows(df: DataFrame, schema: str, function: Callable[..., Iterable[tuple]]) -> DataFrame:
    """Call `function(*values)` for each row of `df`; it yields any number of output rows."""

    def rows(values) -> Iterator[tuple]:
        for value in values:
            yield from function(*value)

    return map_stream(df, schema, rows)


def map_stream(df: DataFrame, schema: str, function: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Call `function` once per partition with an iterator over its rows."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def values(batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(values(batches)):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if len(held) >= ROWS or size >= BYTES:
                yield _batch(held, arrow)
                held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


def filter_texts(df: DataFrame, column: str, wanted: Callable[[str | None], bool]) -> DataFrame:
    """The rows of `df` whose text is `wanted`, with all columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([wanted(t.as_py()) for t in batch.column(place)], pa.bool_()))

    place = df.columns.index(column)
    return df.mapInArrow(run, df.schema)


def replace_texts(df: DataFrame, column: str, new: Callable[[str | None], str | None]) -> DataFrame:
    """`df` with another text in `column`; the other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field = batch.schema.field(place)
            yield batch.set_column(place, field, pa.array([new(t.as_py()) for t in batch.column(place)], field.type))

    place = df.columns.index(column)
    return df.mapInArrow(run, df.schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
    )
