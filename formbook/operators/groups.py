"""Joins, aggregates, ranks, softmax and top-N selection for arbitrarily large groups."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from formbook.operators.running import (
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.operators.skew import (
    SALT,
    HotKeys,
    find_hot_values,
    repartition_by_size,
    get_rows_per_task,
)

# Change sets up to this fraction of the target rows per task are left for Spark to broadcast.
_SMALL_CHANGE_RATIO = 0.05


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null join keys as equal."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def join_in_bounded_tasks(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    table_rows: float,
    how: str = "inner",
) -> DataFrame:
    """Like ``null_safe_join``, but scale the partition count with the estimated ``table_rows``."""
    if table_rows <= get_rows_per_task(left.sparkSession):
        return null_safe_join(left, right, key, how)
    # A null-safe join would add a shuffle, so join on a struct, where nulls already compare equal.
    key_schema = left.select(*key).union(right.select(*key)).schema
    key_struct = struct(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in key_schema
        )
    )
    # The hash comes first because numbers sort faster than structs.
    join_cols = {"_key_hash": xxhash64(key_struct), "_key": key_struct}
    sides = left.withColumns(join_cols), right.withColumns(join_cols).drop(*key)
    left, right = (
        repartition_by_size(side, list(join_cols), table_rows) for side in sides
    )
    return left.join(right, list(join_cols), how).drop(*join_cols)


def estimate_join_rows(stored_df: DataFrame, changes_df: DataFrame) -> int:
    """Return the row count for sizing a join of two stored tables; 0 if ``changes_df`` is small."""
    is_small = changes_df.count() <= _SMALL_CHANGE_RATIO * get_rows_per_task(
        stored_df.sparkSession
    )
    return 0 if is_small else stored_df.count()


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have one row per ``hot_keys.key``.

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt.
    """
    if not hot_keys.hashes:
        return join_in_bounded_tasks(
            df, lookup_df, hot_keys.key, hot_keys.table_rows, how
        )
    salt = pmod(xxhash64(*hot_keys.row_id), hot_keys.pieces)
    all_salts = explode(sequence(lit(0), hot_keys.pieces - 1))
    salted_df = df.withColumn(SALT, salt)
    replicated_df = lookup_df.withColumn(SALT, all_salts)
    return join_in_bounded_tasks(
        salted_df, replicated_df, [*hot_keys.key, SALT], hot_keys.table_rows, how
    ).drop(SALT)


def top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group costs no more to
    shuffle than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_group(df, key, order_by, 1, "_place").drop("_place")


def first_row_per_group_in_bounded_tasks(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply ``first_row_per_group`` by ``hot_keys.key``, scaling partitions with the table size.

    Limiting before the shuffle sorts entire file splits, so it is only done for hot keys.
    """
    if not hot_keys.hashes:
        return first_row_per_group(
            repartition_by_size(df, hot_keys.key, hot_keys.table_rows),
            hot_keys.key,
            order_by,
        )
    non_hot_df = repartition_by_size(
        df.where(~hot_keys.match), hot_keys.key, hot_keys.table_rows
    )
    parts = (
        first_row_per_group(part, hot_keys.key, order_by)
        for part in (non_hot_df, df.where(hot_keys.match))
    )
    return reduce(DataFrame.unionByName, parts)


def with_rank(
    df: DataFrame,
    key: Sequence[str],
    score_col: str,
    tie_break: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Rank the rows of each group from 1 by descending ``score_col``, then by ``tie_break``."""
    ranked_df = with_running_measures(
        df.withColumn("_behind", -col(score_col)),
        key,
        {rank_col: RunningSum(lit(1))},
        RowOrdering(("_behind",), tuple(tie_break)),
        WindowScope.THROUGH_ROW,
    )
    return ranked_df.withColumn(rank_col, col(rank_col).cast("int")).drop("_behind")


def with_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    id_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the named group aggregates to every row. Each aggregate may reference earlier ones.

    Non-hot groups use a window. Rows of hot groups avoid the shuffle and get their aggregates from
    a broadcast join, with one row per hot key and at most ``skew.MAX_SEGMENTS`` hot keys.
    """
    hot_keys = hot_keys or find_hot_values(df, key, [id_col])
    non_hot_df = df.where(~hot_keys.match) if hot_keys.hashes else df
    non_hot_df = repartition_by_size(non_hot_df, key, hot_keys.table_rows)
    for name, agg_expr in aggregates.items():
        non_hot_df = non_hot_df.withColumn(
            name, agg_expr.over(Window.partitionBy(*key))
        )
    if not hot_keys.hashes:
        return non_hot_df
    hot_df = df.where(hot_keys.match)
    for name, agg_expr in aggregates.items():
        hot_agg_df = hot_df.groupBy(*key).agg(agg_expr.alias(name))
        hot_df = null_safe_join(hot_df, broadcast(hot_agg_df), key)
    return non_hot_df.unionByName(hot_df)


def with_log_softmax(
    df: DataFrame,
    key: Sequence[str],
    score_col: str,
    id_col: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the log-softmax of each score within its group; numerically stable for extreme scores."""
    shifted_score = col(score_col) - col("_peak")
    aggregates = {"_peak": F.max(score_col), "_mass": F.sum(exp(shifted_score))}
    return (
        with_group_aggregates(df, key, aggregates, id_col, hot_keys)
        .withColumn(output_col, shifted_score - log("_mass"))
        .drop(*aggregates)
    )


def with_softmax(
    df: DataFrame,
    key: Sequence[str],
    score_col: str,
    id_col: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Convert scores to probabilities that sum to 1 within each group."""
    log_softmax_df = with_log_softmax(df, key, score_col, id_col, output_col, hot_keys)
    return log_softmax_df.withColumn(output_col, exp(output_col))
