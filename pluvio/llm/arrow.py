"""Small helpers for tasks that read Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def texts_utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as the empty text."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``df``; it returns the columns of ``schema`` by name."""
    fields = T._parse_datatype_string(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = arrow_schema(fields)
        for batch in batches:
            if batch.num_rows:
                columns = compute(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, fields)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], Sequence[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep`` is true, with all their columns and without a shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(batch), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def arrow_schema(fields: T.StructType) -> pa.Schema:
    """The Arrow schema of the flat types used by the operators here."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in fields])


def only(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns, whatever characters their names hold."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
