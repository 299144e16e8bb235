"""Running measures per key: cumulative sums, cumulative maxima and rolling means.

Without skew, these are plain window functions over a single shuffle. A hot key is split into
segments that are processed by separate tasks (see ``skew``). Each segment is prefixed with a few
carryover rows representing the preceding data: one with the cumulative aggregates, plus copies of
the latest rows. The same windows run over input and carryover rows, and the latter are then dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    first,
    flatten,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from formbook.operators.skew import (
    SALT,
    SEGMENT,
    HotKeys,
    Key,
    find_hot_values,
    repartition_by_size,
    with_segments,
)
from formbook.sources.storage import materialize

# Row types within a segment, in window sort order.
_CONTEXT_KIND = "_kind"
_CARRIED_TOTALS, _CARRIED_ROW, _OWN_ROW = range(3)


@dataclass(frozen=True)
class RowOrdering:
    """Ascending sort order within a key: by ``step`` (e.g. a race), then by ``tie_break``.

    Together, these columns must uniquely identify a row within its key.
    """

    step: tuple[str, ...]
    tie_break: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.step, *self.tie_break)

    @property
    def row_id(self) -> tuple[str, ...]:
        return self.tie_break or self.step


class WindowScope(Enum):
    """Which rows of the same key are included in a row's window frame."""

    EARLIER_STEPS = auto()
    EARLIER_ROWS = auto()
    THROUGH_ROW = auto()


@dataclass(frozen=True, eq=False)
class _CumulativeMeasure:
    value: Column
    within: Key = ()

    def aggregate(self) -> Column:
        raise NotImplementedError

    def over(self, window: WindowSpec, frame_end: int) -> Column:
        return self.aggregate().over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


class RunningSum(_CumulativeMeasure):
    """Cumulative sum of ``value``, further partitioned by the ``within`` columns."""

    def aggregate(self) -> Column:
        return F.sum(self.value)


class RunningMax(_CumulativeMeasure):
    """Cumulative maximum of ``value``, further partitioned by the ``within`` columns."""

    def aggregate(self) -> Column:
        return F.max(self.value)


@dataclass(frozen=True, eq=False)
class RollingMean:
    """Mean of ``value`` over the last ``rows`` rows, if at least ``min_values`` are non-null."""

    value: Column
    rows: int
    min_values: int = 1
    within = ()

    def over(self, window: WindowSpec, frame_end: int) -> Column:
        frame = window.rowsBetween(frame_end - self.rows + 1, frame_end)
        mean = avg(self.value).over(frame)
        if self.min_values <= 1:
            return mean
        return when(count(self.value).over(frame) >= self.min_values, mean)


Measures = Mapping[str, RunningSum | RunningMax | RollingMean]


def with_running_measures(
    df: DataFrame,
    key: Sequence[str],
    measures: Measures,
    ordering: RowOrdering,
    scope: WindowScope,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the named running measures per key to every row. A measure over no values is null.

    An empty key covers the whole table, and null is treated as a regular key value. Unless
    ``hot_keys`` is provided, ``df`` is sampled eagerly to detect skew. Rows with hot keys are
    read again to build the carryover rows, so materialize ``df`` first if it is expensive.
    """
    key = tuple(key)
    hot_keys = hot_keys or find_hot_values(df, key, ordering.row_id)
    if not hot_keys.hashes:
        return _apply_windows(
            repartition_by_size(df, key, hot_keys.table_rows),
            key,
            measures,
            ordering,
            scope,
        )

    # Carryover rows hold precomputed values, so each measure must read a column of its own name.
    df = df.withColumns({name: measure.value for name, measure in measures.items()})
    measures = {
        name: replace(measure, value=col(name)) for name, measure in measures.items()
    }
    range_cols = ordering.step if scope is WindowScope.EARLIER_STEPS else ordering.order
    df = with_segments(df, hot_keys, range_cols)

    padded_df = df.withColumn(_CONTEXT_KIND, lit(_OWN_ROW))
    for carryover_df in _build_carryover_tables(
        df.where(hot_keys.match), key, measures, ordering
    ):
        padded_df = padded_df.unionByName(carryover_df, allowMissingColumns=True)
    carryover_first = RowOrdering((_CONTEXT_KIND, *ordering.step), ordering.tie_break)
    segment_key = (*key, SEGMENT, SALT)
    padded_df = repartition_by_size(padded_df, segment_key, hot_keys.table_rows)
    result_df = _apply_windows(padded_df, segment_key, measures, carryover_first, scope)
    return result_df.where(col(_CONTEXT_KIND) == _OWN_ROW).drop(
        _CONTEXT_KIND, SEGMENT, SALT
    )


def _apply_windows(
    df: DataFrame,
    partition_key: Key,
    measures: Measures,
    ordering: RowOrdering,
    scope: WindowScope,
) -> DataFrame:
    """Compute the measures per ``partition_key``. All windows reuse the first window's shuffle."""
    frame_end = Window.currentRow if scope is WindowScope.THROUGH_ROW else -1
    window = Window.partitionBy(*partition_key).orderBy(*ordering.order)
    by_context = _group_by_context(measures)
    window_cols = {
        name: measure.over(window, frame_end)
        for name, measure in by_context.pop((), {}).items()
    }
    if by_context:
        window_cols["_place"] = row_number().over(window)
    df = df.withColumns(window_cols)

    if scope is WindowScope.EARLIER_STEPS:
        # The frame of a step's first row covers exactly the earlier steps, so propagate its values.
        step_window = Window.partitionBy(*partition_key, *ordering.step).orderBy(
            *ordering.row_id
        )
        step_frame = step_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumns(
            {name: first(name).over(step_frame) for name in window_cols}
        )

    for within, group in by_context.items():
        context_window = Window.partitionBy(*partition_key, *within).orderBy("_place")
        frame = context_window.rangeBetween(Window.unboundedPreceding, frame_end)
        df = df.withColumns(
            {name: measure.aggregate().over(frame) for name, measure in group.items()}
        )
    return df.drop("_place")


def _group_by_context(measures: Measures) -> dict[Key, Measures]:
    grouped = {}
    for name, measure in measures.items():
        grouped.setdefault(measure.within, {})[name] = measure
    return grouped


def _build_carryover_tables(
    hot_df: DataFrame, key: Key, measures: Measures, ordering: RowOrdering
) -> list[DataFrame]:
    rolling = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, RollingMean)
    }
    cumulative = {
        name: measure for name, measure in measures.items() if name not in rolling
    }
    if rolling and cumulative:
        context_cols = (
            column for within in _group_by_context(measures) for column in within
        )
        required_cols = dict.fromkeys(
            [*key, SEGMENT, SALT, *ordering.order, *context_cols, *measures]
        )
        hot_df = materialize(hot_df.select(*required_cols), "hot-rows")
    tables = [_build_carryover_totals(hot_df, key, cumulative)] if cumulative else []
    if rolling:
        lookback = max(measure.rows for measure in rolling.values())
        tables.append(
            _build_carryover_rows(hot_df, key, ordering.order, list(rolling), lookback)
        )
    return tables


def _build_carryover_totals(
    hot_df: DataFrame, key: Key, measures: Measures
) -> DataFrame:
    """Build one row per segment and ``within`` group with the sums and maxima of earlier segments.

    Each row holds only the measures of its own grouping set, to avoid double counting.
    """
    contexts = list(_group_by_context(measures))
    context_cols = sorted({column for within in contexts for column in within})
    segment_key = [*key, SEGMENT, SALT]

    def aggregate_for_grouping_set(name: str) -> Column:
        within = measures[name].within
        grouping_id = sum(
            2**bit
            for bit, column in enumerate(reversed(context_cols))
            if column not in within
        )
        return when(F.grouping_id() == grouping_id, measures[name].aggregate()).alias(
            name
        )

    window = Window.partitionBy(*key, *context_cols, "_context").orderBy(SEGMENT)
    prior_segments = window.rangeBetween(Window.unboundedPreceding, -1)
    carryover_cols = (
        measure.aggregate().over(prior_segments).alias(name)
        for name, measure in measures.items()
    )
    return (
        hot_df.groupingSets(
            [[*segment_key, *within] for within in contexts],
            *segment_key,
            *context_cols,
        )
        .agg(
            F.grouping_id().alias("_context"),
            *map(aggregate_for_grouping_set, measures),
        )
        .select(
            *segment_key,
            *context_cols,
            lit(_CARRIED_TOTALS).alias(_CONTEXT_KIND),
            *carryover_cols,
        )
    )


def _build_carryover_rows(
    hot_df: DataFrame,
    key: Key,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Copy into each segment the ``lookback`` rows that precede it."""
    latest_first = Window.partitionBy(*key, SEGMENT, SALT).orderBy(*map(desc, order_by))
    key_window = Window.partitionBy(*key)
    # Every segment has at least one row, so the previous ``lookback`` segments are sufficient.
    prior_segments = key_window.orderBy("_segment_no").rangeBetween(-lookback, -1)
    candidates = flatten(collect_list("_latest").over(prior_segments))
    return (
        hot_df.select(*key, SEGMENT, SALT, *order_by, *value_cols)
        .withColumn("_age", row_number().over(latest_first))
        .where(col("_age") <= lookback)
        .groupBy(*key, SEGMENT, SALT)
        .agg(collect_list(struct(*order_by, *value_cols)).alias("_latest"))
        .withColumn("_segment_no", dense_rank().over(key_window.orderBy(SEGMENT)))
        .withColumn("_latest", F.slice(sort_array(candidates, asc=False), 1, lookback))
        .select(
            *key,
            SEGMENT,
            SALT,
            lit(_CARRIED_ROW).alias(_CONTEXT_KIND),
            inline("_latest"),
        )
    )
