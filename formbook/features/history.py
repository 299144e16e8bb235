"""Point-in-time history features for each entry's horse, jockey and trainer.

``WindowScope.EARLIER_STEPS`` includes only earlier races and must be used for model inputs.
``WindowScope.EARLIER_ROWS`` also includes earlier-loaded rows of the same race, so the result of a
trainer's first runner leaks into the features of the second; ``detect_same_race_leakage`` measures
how often that happens.

With no history, start counts are 0, while sums and rates are null. A null horse, jockey, trainer or
surface gets null for the corresponding features, and null keys never match each other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from formbook.columns import RACE, STARTER_KEY
from formbook.features.entries import RACE_ORDER
from formbook.functions.racing import in_the_money, won
from formbook.operators.running import (
    RunningMax,
    Measures,
    RollingMean,
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.operators.skew import HotKeys, Key, find_hot_keys, repartition_by_size

# Jockey and trainer form is the rolling win rate over the last 50 starts, with a minimum of 5.
RECENT_FORM_WINDOW = 50
MIN_FORM_STARTS = 5

HORSE_CAREER_COLUMNS = (
    "horse_prior_starts",
    "horse_prior_wins",
    "horse_win_pct",
    "horse_prior_itm",
    "horse_itm_pct",
    "horse_is_debut",
)
HORSE_FORM_COLUMNS = (
    "horse_avg_speed_last3",
    "horse_avg_speed_last5",
    "horse_best_speed_lifetime",
    "horse_avg_finish_last5",
    "horse_prev_race_date",
    "horse_days_since_last_race",
)
HORSE_CONTEXTS = {
    "horse_surface": "surface",
    "horse_distbucket": "sprint_route",
    "horse_track": "track_code",
}
HORSE_CONTEXT_COLUMNS = tuple(
    f"{prefix}_{metric}"
    for prefix in HORSE_CONTEXTS
    for metric in ("win_pct", "starts")
)
JOCKEY_COLUMNS = (
    "jockey_prior_mounts",
    "jockey_prior_wins",
    "jockey_win_pct",
    "jockey_prior_itm",
    "jockey_itm_pct",
    "jockey_win_pct_last50",
)
TRAINER_COLUMNS = (
    "trainer_prior_starts",
    "trainer_prior_wins",
    "trainer_win_pct",
    "trainer_win_pct_last50",
)
TRAINER_HORSE_COLUMNS = ("trainer_horse_prior_starts", "trainer_horse_prior_wins")


@dataclass(frozen=True)
class EntitySpec:
    """Definition of an entity type (horse, jockey or trainer) and its history ``columns``.

    Each column is either a running aggregate from ``measures`` or ``derived`` from those
    aggregates. ``reads`` lists the required input columns.
    """

    name: str
    key: str
    reads: tuple[str, ...]
    columns: tuple[str, ...]
    measures: Callable[[], Measures]
    derived: Callable[[], dict[str, Column]]


def _horse_aggregates() -> Measures:
    start = lit(1)
    win = won()
    speed = col("post_speed_rating")
    aggregates = {
        "horse_prior_starts": RunningSum(start),
        "horse_prior_wins": RunningSum(win),
        "horse_prior_itm": RunningSum(in_the_money()),
        "horse_avg_speed_last3": RollingMean(speed, 3),
        "horse_avg_speed_last5": RollingMean(speed, 5),
        "horse_best_speed_lifetime": RunningMax(speed),
        "horse_avg_finish_last5": RollingMean(col("post_official_fin"), 5),
        "horse_prev_race_date": RunningMax(col("race_date")),
        "trainer_horse_prior_starts": RunningSum(start, within=("trainer_key",)),
        "trainer_horse_prior_wins": RunningSum(win, within=("trainer_key",)),
    }
    for prefix, context_col in HORSE_CONTEXTS.items():
        aggregates[f"{prefix}_starts"] = RunningSum(start, within=(context_col,))
        aggregates[f"{prefix}_wins"] = RunningSum(win, within=(context_col,))
    return aggregates


def _horse_derived_columns() -> dict[str, Column]:
    derived_cols = {
        "horse_prior_starts": _coalesce_zero("horse_prior_starts"),
        "horse_win_pct": try_divide("horse_prior_wins", "horse_prior_starts"),
        "horse_itm_pct": try_divide("horse_prior_itm", "horse_prior_starts"),
        "horse_is_debut": isnull("horse_prior_starts").cast("int"),
        "horse_days_since_last_race": datediff("race_date", "horse_prev_race_date"),
        "trainer_horse_prior_starts": _when_not_null(
            "trainer_key", _coalesce_zero("trainer_horse_prior_starts")
        ),
        "trainer_horse_prior_wins": _when_not_null(
            "trainer_key", col("trainer_horse_prior_wins")
        ),
    }
    for prefix, context_col in HORSE_CONTEXTS.items():
        starts_col = f"{prefix}_starts"
        wins_col = f"{prefix}_wins"
        derived_cols[starts_col] = _when_not_null(
            context_col, _coalesce_zero(starts_col)
        )
        derived_cols[f"{prefix}_win_pct"] = _when_not_null(
            context_col, try_divide(wins_col, starts_col)
        )
    return derived_cols


def _jockey_aggregates() -> Measures:
    return {
        "jockey_prior_mounts": RunningSum(lit(1)),
        "jockey_prior_wins": RunningSum(won()),
        "jockey_prior_itm": RunningSum(in_the_money()),
        "jockey_win_pct_last50": RollingMean(
            won(), RECENT_FORM_WINDOW, MIN_FORM_STARTS
        ),
    }


def _jockey_derived_columns() -> dict[str, Column]:
    return {
        "jockey_prior_mounts": _coalesce_zero("jockey_prior_mounts"),
        "jockey_win_pct": try_divide("jockey_prior_wins", "jockey_prior_mounts"),
        "jockey_itm_pct": try_divide("jockey_prior_itm", "jockey_prior_mounts"),
    }


def _trainer_aggregates() -> Measures:
    return {
        "trainer_prior_starts": RunningSum(lit(1)),
        "trainer_prior_wins": RunningSum(won()),
        "trainer_win_pct_last50": RollingMean(
            won(), RECENT_FORM_WINDOW, MIN_FORM_STARTS
        ),
    }


def _trainer_derived_columns() -> dict[str, Column]:
    return {
        "trainer_prior_starts": _coalesce_zero("trainer_prior_starts"),
        "trainer_win_pct": try_divide("trainer_prior_wins", "trainer_prior_starts"),
    }


def _coalesce_zero(column: str) -> Column:
    return coalesce(column, lit(0))


def _when_not_null(key: str, value: Column) -> Column:
    return when(isnotnull(key), value)


_FINISH_COLUMNS = ("post_official_fin",)
HORSE = EntitySpec(
    "horse",
    "horse_name",
    (
        *_FINISH_COLUMNS,
        "post_speed_rating",
        "race_date",
        "trainer_key",
        *HORSE_CONTEXTS.values(),
    ),
    (
        *HORSE_CAREER_COLUMNS,
        *HORSE_FORM_COLUMNS,
        *HORSE_CONTEXT_COLUMNS,
        *TRAINER_HORSE_COLUMNS,
    ),
    _horse_aggregates,
    _horse_derived_columns,
)
JOCKEY = EntitySpec(
    "jockey",
    "jockey_key",
    _FINISH_COLUMNS,
    JOCKEY_COLUMNS,
    _jockey_aggregates,
    _jockey_derived_columns,
)
TRAINER = EntitySpec(
    "trainer",
    "trainer_key",
    _FINISH_COLUMNS,
    TRAINER_COLUMNS,
    _trainer_aggregates,
    _trainer_derived_columns,
)
ENTITY_SPECS = (HORSE, JOCKEY, TRAINER)
HISTORY_COLUMNS = (
    *HORSE_CAREER_COLUMNS,
    *HORSE_FORM_COLUMNS,
    *HORSE_CONTEXT_COLUMNS,
    *JOCKEY_COLUMNS,
    *TRAINER_COLUMNS,
    *TRAINER_HORSE_COLUMNS,
)


def build_entity_history(
    entries: DataFrame,
    entity: EntitySpec,
    scope: WindowScope,
    ordering: RowOrdering = RACE_ORDER,
    hot_keys: HotKeys | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each ``entry_id`` with ``passthrough_cols`` and the history columns of one entity type.

    Horse history requires ``sprint_route``. The default ordering sorts same-day races by track
    code; pass a different one if the entries have actual start times.
    """
    required_cols = dict.fromkeys(
        ["entry_id", *passthrough_cols, *ordering.order, entity.key, *entity.reads]
    )
    projected = entries.select(*required_cols)
    with_aggregates = with_running_measures(
        projected, [entity.key], entity.measures(), ordering, scope, hot_keys
    )
    has_key = isnotnull(entity.key)
    derived_cols = entity.derived()
    history_cols = (
        when(has_key, derived_cols[name] if name in derived_cols else col(name)).alias(
            name
        )
        for name in entity.columns
    )
    return with_aggregates.select("entry_id", *passthrough_cols, *history_cols)


def build_entity_histories(
    entries: DataFrame,
    scope: WindowScope,
    hot_keys: Mapping[Key, HotKeys],
    ordering: RowOrdering = RACE_ORDER,
) -> list[DataFrame]:
    """Return the result of ``build_entity_history`` for each entity type."""
    return [
        build_entity_history(entries, entity, scope, ordering, hot_keys[(entity.key,)])
        for entity in ENTITY_SPECS
    ]


def build_history_table(
    entries: DataFrame,
    scope: WindowScope,
    ordering: RowOrdering = RACE_ORDER,
    hot_keys: Mapping[Key, HotKeys] | None = None,
) -> DataFrame:
    """Return each ``entry_id`` with all thirty history columns.

    Each entity's history is computed independently on a narrow projection, and the results are
    joined. This shuffles and sorts far less data than passing increasingly wide rows through each
    entity in sequence.
    """
    hot_keys = hot_keys or hot_entry_keys(entries)
    histories = build_entity_histories(entries, scope, hot_keys, ordering)
    joined = join_on_entry_id(*histories, rows=hot_keys[(HORSE.key,)].table_rows)
    return joined.select("entry_id", *HISTORY_COLUMNS)


def hot_entry_keys(entries: DataFrame) -> dict[Key, HotKeys]:
    """Find the hot race, starter, horse, jockey and trainer keys in a single scan of the entries."""
    return find_hot_keys(
        entries,
        [RACE, STARTER_KEY, *((entity.key,) for entity in ENTITY_SPECS)],
        ["entry_id"],
    )


def join_on_entry_id(*tables: DataFrame, rows: float) -> DataFrame:
    """Join tables that have one row per entry on ``entry_id``; ``rows`` is the estimated row count.

    Uses sort-merge joins because none of the tables is small enough to broadcast.
    """
    repartitioned = (repartition_by_size(table, ["entry_id"], rows) for table in tables)
    return reduce(
        lambda left, right: left.join(right.hint("merge"), "entry_id"), repartitioned
    )


def with_last_speed(entries: DataFrame) -> DataFrame:
    """Add ``last_speed``, the horse's speed rating in its previous race, or null if it has none."""
    aggregates = {"last_speed": RollingMean(col("post_speed_rating"), 1)}
    with_aggregates = with_running_measures(
        entries, [HORSE.key], aggregates, RACE_ORDER, WindowScope.EARLIER_STEPS
    )
    return with_aggregates.withColumn(
        "last_speed", _when_not_null(HORSE.key, col("last_speed"))
    )


def join_form_as_of_race_day(
    starters: DataFrame, entries: DataFrame, starter_id_col: str
) -> DataFrame:
    """Add each starter's horse form, using only races strictly before its ``race_date``.

    This as-of join avoids a range join: post-race form snapshots are unioned with the starters,
    and each starter takes the latest snapshot from an earlier day.
    """
    speed = col("post_speed_rating")
    form_aggregates = {
        "starts": RunningSum(lit(1)),
        "wins": RunningSum(won()),
        "recent_speed": RollingMean(speed, 3),
        "best_speed": RunningMax(speed),
    }
    horse_entries = entries.select(
        HORSE.key, *RACE_ORDER.order, *_FINISH_COLUMNS, speed
    ).dropna(subset=HORSE.key)
    snapshots = with_running_measures(
        horse_entries, [HORSE.key], form_aggregates, RACE_ORDER, WindowScope.THROUGH_ROW
    )
    events = starters.withColumn("_event_id", col(starter_id_col)).unionByName(
        snapshots.select(
            HORSE.key,
            "race_date",
            xxhash64("entry_id").alias("_event_id"),
            struct(*form_aggregates, "race_date").alias("_after_run"),
        ),
        allowMissingColumns=True,
    )
    # The start count is the first struct field and always increases, so the max is the latest snapshot.
    with_form = with_running_measures(
        events,
        [HORSE.key],
        {"_form": RunningMax(col("_after_run"))},
        RowOrdering(("race_date",), ("_event_id",)),
        WindowScope.EARLIER_STEPS,
    )
    return with_form.where(isnull("_after_run")).select(
        *starters.columns,
        _when_not_null(HORSE.key, _coalesce_zero("_form.starts")).alias(
            "horse_prior_starts"
        ),
        try_divide("_form.wins", "_form.starts").alias("horse_win_pct"),
        col("_form.recent_speed").alias("horse_avg_speed_last3"),
        col("_form.best_speed").alias("horse_best_speed_lifetime"),
        datediff("race_date", "_form.race_date").alias("horse_days_since_last_race"),
    )


def detect_same_race_leakage(entries: DataFrame) -> DataFrame:
    """Find horses, jockeys and trainers whose row-level history leaks a result from the same race.

    A row counts toward ``exposed_rows`` if its key has an earlier row in the same race, and toward
    ``saw_winner`` if one of those earlier rows won.
    """
    entity_structs = (
        struct(lit(entity.name).alias("role"), col(entity.key).alias("entity_key"))
        for entity in ENTITY_SPECS
    )
    entity_rows = entries.select(
        *RACE_ORDER.order, won().alias("won"), inline(array(*entity_structs))
    ).where(isnotnull("entity_key"))
    aggregates = {"rows_seen": RunningSum(lit(1)), "wins_seen": RunningSum(col("won"))}
    return (
        with_running_measures(
            entity_rows,
            ["role", "entity_key", *RACE],
            aggregates,
            RowOrdering(RACE_ORDER.tie_break),
            WindowScope.EARLIER_ROWS,
        )
        .groupBy("role", "entity_key")
        .agg(
            count("*").alias("entries"),
            count("rows_seen").alias("exposed_rows"),
            count_if(col("rows_seen") == 1).alias("exposed_races"),
            count_if(col("wins_seen") > 0).alias("saw_winner"),
        )
        .where(col("exposed_rows") > 0)
    )
