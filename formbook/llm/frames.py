"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from formbook.llm.arrays import slice_by_weight
from formbook.llm.words import BATCH_BYTES, byte_lengths
from formbook.sources.storage import ScratchSpace

# The text hash distinguishes rows that share a doc_id.
TEXT_KEY = ("doc_id", "text_hash")

_MAX_BROADCAST_KEYS = 500_000
_DUPLICATES_PER_TASK = 256


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``TEXT_KEY`` columns and ``text``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, xxhash64("text").alias("text_hash"), "text")


def join_on_text_key(
    docs: DataFrame, right_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``right_df`` on ``TEXT_KEY`` as a struct column. Return the result and the column name."""
    struct_name = unique_column_name(docs)
    right = col(struct_name)
    condition = col("doc_id").eqNullSafe(right["doc_id"]) & (
        xxhash64("text") == right["text_hash"]
    )
    return (
        docs.join(right_df.select(struct("*").alias(struct_name)), condition, how),
        struct_name,
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of numeric keys if it is small, to avoid a shuffle join."""
    return broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_KEYS else keys_df


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields as top-level columns."""
    temp_name = unique_column_name(rows)
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def unpack_row(packed_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace same-named fields."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    row_cols = (col("row")[name].alias(name) for name in names)
    return packed_df.select(
        *row_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Hash every field of the ``row`` struct. Spark's built-in hash skips nulls and rejects maps."""
    hash_inputs = []
    for field in schema:
        value = col("row")[field.name]
        type_name = field.dataType.simpleString()
        is_unhashable = "map<" in type_name or "variant" in type_name
        hash_inputs += [value.isNull(), to_json(value) if is_unhashable else value]
    return xxhash64(lit(seed), *hash_inputs)


def make_text_udf(
    func: Callable[..., pa.Array], return_ddl: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on batches sized by its first column, the text."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = slice_by_weight(byte_lengths(columns[0]), batch_bytes)
        results = [
            func(*(column[batch_slice] for column in columns)) for batch_slice in slices
        ]
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    # Mark as nondeterministic so Catalyst does not inline the UDF into filters and run it twice.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()


class KeySalter:
    """Salt each ``key`` of ``rows`` into buckets with a total ``weight`` up to about ``max_weight``.

    Both methods add a column ``output_col`` that identifies the bucket across all keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        weight: Column,
        max_weight: int,
        scratch: ScratchSpace,
    ):
        self._rows, self._key = rows, key
        num_buckets = ceil(F.sum(weight) / max_weight).alias("parts")
        self._parts = scratch.store(rows.groupBy(key).agg(num_buckets))

    def deal(self, id_cols: Sequence[str], output_col: str) -> DataFrame:
        """Assign each row to one bucket of its key by hashing ``id_cols``."""
        salted_key = xxhash64(self._key, pmod(xxhash64(*id_cols), col("parts")))
        return (
            self._rows.join(self._parts, self._key)
            .withColumn(output_col, salted_key)
            .drop("parts")
        )

    def copy(self, other_df: DataFrame, output_col: str) -> DataFrame:
        """Replicate each row of ``other_df`` to every bucket of its key.

        Replicas after the first are generated after a shuffle, so no single task creates them all.
        """
        joined_df = other_df.join(self._parts, self._key)
        max_salt = col("parts") - 1
        zero = lit(0).cast("long")
        chunk_start = col("part")
        extra_replicas_df = (
            joined_df.where(max_salt > 0)
            .withColumn(
                "part",
                explode(sequence(zero + 1, max_salt, zero + _DUPLICATES_PER_TASK)),
            )
            .repartition(xxhash64("part", *other_df.columns))
            .withColumn("last", least(max_salt, chunk_start + _DUPLICATES_PER_TASK - 1))
            .withColumn("part", explode(sequence(chunk_start, "last")))
        )
        replicas_df = joined_df.withColumn("part", zero).unionByName(
            extra_replicas_df.drop("last")
        )
        return replicas_df.withColumn(output_col, xxhash64(self._key, "part")).drop(
            "part", "parts"
        )


def unique_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name
