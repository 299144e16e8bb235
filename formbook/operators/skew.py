"""Detect hot keys that are too large for one task and range-partition their rows into segments.

Both steps use a small sample and only affect how work is distributed: the operators built on them
return exact results regardless of which keys are flagged as hot or where the range bounds fall.

A key is hot if it would fill more than a quarter of a shuffle partition or exceeds the target rows
per task. Regardless of table size, there are at most ``MAX_SEGMENTS`` hot keys and about as many
range bounds. Nothing else is collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from formbook.session import get_shuffle_partitions, round_up_to_full_waves

# Keys with fewer rows than this are never split: one task sorts them in milliseconds.
MIN_ROWS_SETTING = "spark.formbook.skew.minRows"
DEFAULT_MIN_ROWS = 32_768

# Target number of rows for one task to sort, regardless of table size.
TASK_ROWS_SETTING = "spark.formbook.taskRows"
DEFAULT_TASK_ROWS = 250_000

Key = tuple[str, ...]

SEGMENT = "_segment"
SALT = "_salt"

MAX_SEGMENTS = 16_384
_SEGMENTS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SEGMENT = 128
_EMPTY_KEY_HASH = 0


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key``, identified by hash, that have more than ``segment_rows`` rows.

    ``row_id`` identifies a row within a key, and ``most_rows`` estimates the largest key's size.
    ``table_rows`` estimates the total row count, or is 0 if the table is too small for a hot key.
    """

    key: Key
    row_id: Key
    hashes: tuple[int, ...]
    segment_rows: int
    most_rows: float
    table_rows: float

    @cached_property
    def match(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return _key_hash(self.key).isin(*self.hashes)

    @property
    def pieces(self) -> Column:
        """Number of salt buckets for a row's key, chosen so that no bucket is too large."""
        return when(
            self.match, math.ceil(self.most_rows / self.segment_rows)
        ).otherwise(1)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[Key], id_cols: Sequence[str]
) -> dict[Key, HotKeys]:
    """Detect the hot values of each of ``keys`` in a single small job.

    ``id_cols`` identifies a row within a key. Sampling filters on its hash, which Catalyst pushes
    below joins, so the job costs little more than a scan of the key columns.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SEGMENT / min_rows)
    global_key = ()
    hashes = array(*(_key_hash(key) for key in (*keys, global_key)))
    largest_groups = (
        hash_sample(rows, id_cols, fraction)
        .select(posexplode(hashes).alias("key_no", "hash"))
        .groupBy("key_no", "hash")
        .agg((count("*") / fraction).alias("size"))
        .where(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(len(keys) * MAX_SEGMENTS + 1)
    )
    table_rows = largest_groups[0].size if largest_groups else 0
    segment_rows = max(min_rows, _target_segment_rows(spark, table_rows))

    def build_hot_keys(key_index: int, key: Key) -> HotKeys:
        sizes = {
            g.hash: g.size
            for g in largest_groups
            if g.key_no == key_index and g.size > segment_rows
        }
        max_rows = max(sizes.values(), default=0)
        return HotKeys(
            key, tuple(id_cols), tuple(sizes), segment_rows, max_rows, table_rows
        )

    return {key: build_hot_keys(key_index, key) for key_index, key in enumerate(keys)}


def find_hot_values(
    rows: DataFrame, key: Sequence[str], id_cols: Sequence[str]
) -> HotKeys:
    """Run ``find_hot_keys`` for a single key."""
    return find_hot_keys(rows, [tuple(key)], id_cols)[tuple(key)]


def global_hot_key(rows: DataFrame, id_cols: Sequence[str]) -> HotKeys:
    """Mark the empty key as hot without sampling, since it covers the whole table."""
    row_count = rows.count()
    segment_rows = max(
        _SAMPLED_ROWS_PER_SEGMENT, _target_segment_rows(rows.sparkSession, row_count)
    )
    return HotKeys(
        (), tuple(id_cols), (_EMPTY_KEY_HASH,), segment_rows, row_count, row_count
    )


def repartition_by_size(
    rows: DataFrame, key: Sequence[Column | str], table_rows: float
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``table_rows``.

    By default, Spark never exceeds the session's shuffle partition count and coalesces partitions
    by compressed size, while a task with chained windows or joins buffers its rows once per sort.
    """
    spark = rows.sparkSession
    num_tasks = table_rows / get_rows_per_task(spark)
    return (
        rows.repartition(round_up_to_full_waves(spark, num_tasks), *key)
        if key and num_tasks > 1
        else rows
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of rows for one task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def with_segments(rows: DataFrame, hot: HotKeys, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows of each hot key by ``order_by`` into segments of similar size.

    Within a key, a higher ``SEGMENT`` sorts strictly later. Rows equal to a range bound form their
    own segment, which ``SALT`` splits further if it is too large.
    Both columns are 0 for non-hot keys.
    """
    rows = rows.withColumn(
        "_at", when(hot.match, struct(_key_hash(hot.key), *order_by))
    )
    bounds = _compute_range_bounds(rows.where(hot.match), hot)
    # Embed the bounds in the plan as a literal so that retried tasks assign the same segments.
    bound_type = (
        StructType().add("at", rows.schema["_at"].dataType).add("salts", "long")
    )
    bounds_json = ",".join(
        f'{{"at":{bound},"salts":{num_salts}}}' for bound, num_salts in bounds.items()
    )
    bounds_array = from_json(lit(f"[{bounds_json}]"), ArrayType(bound_type))
    sort_key = col("_at")

    def advance_search(offset: Column, step: Column) -> Column:
        can_advance = get(bounds_array, offset + step - 1)["at"] <= sort_key
        return when(can_advance, offset + step).otherwise(offset)

    step_sizes = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    binary_search = aggregate(lit(step_sizes), lit(0), advance_search)
    lower_bound = get(bounds_array, col("_passed") - 1)
    is_on_bound = lower_bound["at"] == sort_key
    segment_cols = {
        SEGMENT: 2 * col("_passed") - when(is_on_bound, 1).otherwise(0),
        SALT: when(
            is_on_bound, pmod(xxhash64(*hot.row_id), lower_bound["salts"])
        ).otherwise(0),
    }
    indexed_df = rows.withColumn(
        "_passed", when(sort_key.isNull(), 0).otherwise(binary_search)
    )
    return indexed_df.withColumns(segment_cols).drop("_at", "_passed")


def _compute_range_bounds(hot_df: DataFrame, hot: HotKeys) -> Counter[str]:
    """Return sorted, evenly spaced ``_at`` values as JSON, with how many segments each spans."""
    stride = min(_SAMPLED_ROWS_PER_SEGMENT, hot.segment_rows)
    row_number = F.row_number().over(Window.partitionBy("key_hash").orderBy("_at"))
    sampled_bounds = (
        hash_sample(hot_df, hot.row_id, stride / hot.segment_rows)
        .select(_key_hash(hot.key).alias("key_hash"), "_at")
        .withColumn("place", row_number)
        .where(col("place") % stride == 0)
        .select("key_hash", "place", to_json("_at"))
        .collect()
    )
    return Counter(bound for _, _, bound in sorted(sampled_bounds))


def _target_segment_rows(spark: SparkSession, table_rows: float) -> int:
    """Return a fraction of a shuffle partition, capped at one task if ``MAX_SEGMENTS`` allows."""
    segment_rows = table_rows / (
        _SEGMENTS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    return int(
        max(min(segment_rows, get_rows_per_task(spark)), table_rows / MAX_SEGMENTS)
    )


def _key_hash(key: Sequence[str]) -> Column:
    return xxhash64(*key) if key else lit(_EMPTY_KEY_HASH).cast("long")


def hash_sample(rows: DataFrame, id_cols: Sequence[str], fraction: float) -> DataFrame:
    """Deterministically sample about ``fraction`` of the rows, regardless of partitioning."""
    if fraction >= 1:
        return rows
    return rows.where(xxhash64(*id_cols) < int(fraction * 2**64) - 2**63)
