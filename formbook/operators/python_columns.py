"""Apply Python functions to large values, such as whole files, that Spark cannot decode."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Keep output batches small, because a single result may be a multi-megabyte file.
_RESULTS_PER_BATCH = 64


def expand_column(
    df: DataFrame,
    input_col: str,
    expand_fn: Callable[[Any], Iterable[Any]],
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``, emitting one row per value ``expand_fn`` yields.

    Unlike a UDF, this is never inlined into downstream filters, so each value is decoded only once.
    """
    arrow_type = to_arrow_type(output_type)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([input_col])
            results = (
                (row_index, result)
                for row_index, value in enumerate(batch[input_col])
                for result in expand_fn(value.as_py())
            )
            while chunk := list(islice(results, _RESULTS_PER_BATCH)):
                row_indices, values = zip(*chunk, strict=True)
                replicated = passthrough.take(list(row_indices))
                columns = [*replicated.columns, pa.array(values, arrow_type)]
                yield pa.record_batch(
                    columns, names=[*replicated.column_names, output_col]
                )

    schema = StructType([*df.drop(input_col).schema]).add(output_col, output_type)
    return df.mapInArrow(expand_batches, schema)


def convert_column(
    df: DataFrame,
    input_col: str,
    convert_fn: Callable[[Any], Any],
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col`` by applying ``convert_fn``. Nulls are preserved."""
    return expand_column(
        df,
        input_col,
        lambda value: [None if value is None else convert_fn(value)],
        output_col,
        output_type,
    )
