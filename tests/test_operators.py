import random
import statistics

import pytest
from pyspark.sql.functions import col, lit

from formbook.operators.groups import salted_lookup_join, with_softmax
from formbook.operators.medians import approximate_medians, summarize_columns
from formbook.operators.running import (
    RunningMax,
    RollingMean,
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.operators.skew import SALT, SEGMENT, find_hot_values, with_segments
from formbook.sources.storage import create_local_df
from tests.support.tables import assert_same_rows

TIMELINE = RowOrdering(("step",), ("id",))


def make_skewed_events():
    """Generate events with two hot keys (one null) and a third of the rows in a single step."""
    rng = random.Random(1)
    return [
        {
            "id": event_id,
            "key": rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            "step": rng.choice([20, rng.randrange(40), rng.choice([None, *range(40)])]),
            "side": rng.choice(["a", "b", None]),
            "lane": rng.randrange(25),
            "value": rng.choice([None, rng.uniform(-5, 5), rng.uniform(-5, 5)]),
        }
        for event_id in rng.sample(range(10_000), 500)
    ]


def reference_window_aggregates(events, scope):
    def get_step(event):
        return -1 if event["step"] is None else event["step"]

    def is_in_window(event, other):
        if get_step(other) != get_step(event) or scope is WindowScope.EARLIER_STEPS:
            return get_step(other) < get_step(event)
        return other["id"] < event["id"] or (
            other is event and scope is WindowScope.THROUGH_ROW
        )

    def get_values(rows, **filters):
        return [
            r["value"]
            for r in rows
            if r["value"] is not None and r.items() >= filters.items()
        ]

    ordered = sorted(events, key=lambda event: (get_step(event), event["id"]))
    for event in events:
        window = [
            other
            for other in ordered
            if other["key"] == event["key"] and is_in_window(event, other)
        ]
        recent_values = get_values(window[-45:])
        side_values = get_values(window, side=event["side"])
        yield event | {
            "rows": len(window) or None,
            "side_total": sum(side_values) if side_values else None,
            "lane_best": max(
                get_values(window, side=event["side"], lane=event["lane"]), default=None
            ),
            "previous": window[-1]["value"] if window else None,
            "recent": (
                statistics.mean(recent_values) if len(recent_values) >= 3 else None
            ),
        }


@pytest.mark.parametrize("scope", WindowScope)
@pytest.mark.parametrize("split", [False, True])
def test_running_measures_match_reference(spark, request, scope, split):
    if split:
        request.getfixturevalue("split_hot_keys")
    events = make_skewed_events()
    schema = "id int, key string, step int, side string, lane int, value double"
    df = create_local_df(spark, (event.values() for event in events), schema)
    value = col("value")
    measures = {
        "rows": RunningSum(lit(1)),
        "side_total": RunningSum(value, within=("side",)),
        "lane_best": RunningMax(value, within=("side", "lane")),
        "previous": RollingMean(value, 1),
        "recent": RollingMean(value, 45, min_values=3),
    }
    assert len(find_hot_values(df, ["key"], ["id"]).hashes) == (2 if split else 0)
    result_df = with_running_measures(df, ["key"], measures, TIMELINE, scope)
    assert_same_rows(result_df, list(reference_window_aggregates(events, scope)))


@pytest.mark.parametrize("step", ["id div 7", "0"], ids=["many steps", "a single step"])
def test_hot_key_is_split_into_balanced_segments(spark, step):
    df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", f"{step} AS step"
    )
    hot_keys = find_hot_values(df, ["key"], ["id"])
    segments = (
        with_segments(df, hot_keys, ["step"]).where("key = -1").groupBy(SEGMENT, SALT)
    )
    sizes = [segment["count"] for segment in segments.count().collect()]
    assert len(hot_keys.hashes) == 1
    assert sum(sizes) == 300_000
    assert max(sizes) < 900_000 / 8


def test_softmax_handles_hot_key_with_extreme_scores(spark, split_hot_keys):
    scores = [(None, 900.0)] * 40 + [
        (None, -900.0),
        ("a", -900.0),
        ("a", -900.0),
        ("b", 3.0),
    ]
    indexed_rows = ((row_id, *row) for row_id, row in enumerate(scores))
    df = create_local_df(spark, indexed_rows, "id int, g string, s double")
    results = with_softmax(df, ["g"], "s", "id", "p").orderBy("id").collect()
    assert [row.p for row in results] == pytest.approx([1 / 40] * 40 + [0, 0.5, 0.5, 1])


def test_medians(spark, split_hot_keys):
    rng = random.Random(2)
    columns = {
        "even": [rng.random() for _ in range(200)],
        "empty": [None] * 200,
        "odd": [None] + [rng.gauss(1e9, 1) for _ in range(199)],
        "tied": [1.0] * 100 + [4.0] * 100,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_local_df(spark, zip(*columns.values(), strict=True), schema)
    non_null = {
        name: list(filter(None, values))
        for name, values in columns.items()
        if any(values)
    }

    summaries = summarize_columns(df, list(columns))
    assert [summary.name for summary in summaries] == list(non_null)
    for summary in summaries:
        values = non_null[summary.name]
        assert summary.median == statistics.median(values)
        assert (summary.values, summary.nulls) == (len(values), 200 - len(values))
        variance = summary.squared_deviations / len(values)
        assert variance == pytest.approx(statistics.pvariance(values))

    estimates = approximate_medians(df, list(columns)).collect()
    expected = [
        (name, len(non_null[name]), statistics.median_low(non_null[name]))
        for name in non_null
    ]
    assert sorted(map(tuple, estimates)) == expected


def test_salted_join_matches_rows_without_duplicates(spark, split_hot_keys):
    df = spark.range(300).selectExpr("id", "if(id < 200, nullif(id % 2, 0), id) AS key")
    lookup_df = create_local_df(
        spark, [(None, "a"), (1, "b"), (250, "c"), (-1, "d")], "key long, v string"
    )
    hot_keys = find_hot_values(df, ["key"], ["id"])
    counts = (
        salted_lookup_join(df, lookup_df, hot_keys, "left")
        .groupBy("v")
        .count()
        .collect()
    )
    assert len(hot_keys.hashes) == 2
    assert dict(counts) == {"a": 100, "b": 100, "c": 1, None: 99}
