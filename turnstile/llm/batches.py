"""Helpers for operators that add columns to a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from turnstile.session import limit_batches


def extended(df: DataFrame, columns: str) -> T.StructType:
    """The schema of ``df`` followed by the ``columns`` of a DDL text."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(columns).fields])


def slices(
    batches: Iterator[pa.RecordBatch], column: str, characters: int
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches whose texts hold about ``characters`` together (a longer text
    is a slice of its own), each with its texts. A null text reads as an empty one.

    Arrow keeps the memory of what a slice needed. It is given back before the next one, since
    workers live on through later steps."""
    for batch in batches:
        ends, at, size = [], 0, 0
        for i, length in enumerate(pc.utf8_length(batch.column(column)).fill_null(0).to_pylist()):
            if size and size + length > characters:
                ends.append(i)
                size = 0
            size += length
        for end in [*ends, batch.num_rows] if batch.num_rows else []:
            part = batch.slice(at, end - at)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            at = end
            pa.default_memory_pool().release_unused()


def map_texts(df: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` for rows with long texts, which reach a Python worker in small batches."""
    limit_batches(df.sparkSession)
    return df.mapInArrow(function, schema)
