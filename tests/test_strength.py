"""Test strength ratings against a Newton's method reference fit on all pairwise results."""

import random
from collections import defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from formbook.columns import RACE
from formbook.models import strength
from formbook.operators import minimize
from formbook.queries.models import horse_strength_ratings
from formbook.session import run_concurrently
from formbook.sources.storage import ScratchSpace
from tests.support.tables import make_input_df, read_rows, collect_rows


def reference_pairwise_results(entries):
    """Yield (race, horse, opponent, outcome) per ordered pair: 1 for a win, 0.5 a tie, 0 a loss."""
    finishes_by_race = defaultdict(dict)
    for row in sorted(entries, key=lambda row: row["entry_id"]):
        if row["horse_name"] is not None and (row["post_official_fin"] or 0) >= 1:
            finishes = finishes_by_race[tuple(row[name] for name in RACE)]
            finishes.setdefault(row["horse_name"], row["post_official_fin"])
    for race, finishes in finishes_by_race.items():
        for horse, opponent in permutations(finishes, 2):
            yield race, horse, opponent, (finishes[horse] < finishes[opponent]) + (
                finishes[horse] == finishes[opponent]
            ) / 2


def assert_ratings_within_tolerance(ratings, entries):
    races, horses, opponents, wins = zip(
        *reference_pairwise_results(entries), strict=True
    )
    index_by_horse = {row["horse_name"]: i for i, row in enumerate(ratings)}
    assert index_by_horse.keys() == set(horses) and len(index_by_horse) == len(ratings)
    horse_idx, opponent_idx = (
        np.array([index_by_horse[name] for name in names])
        for names in (horses, opponents)
    )
    expected = np.zeros(len(index_by_horse))
    for _ in range(12):
        win_probs = 1 / (1 + np.exp(expected[opponent_idx] - expected[horse_idx]))
        hessian = np.diag(1 + np.bincount(horse_idx, win_probs * (1 - win_probs)))
        np.subtract.at(hessian, (horse_idx, opponent_idx), win_probs * (1 - win_probs))
        expected -= np.linalg.solve(
            hessian, expected + np.bincount(horse_idx, win_probs - wins)
        )

    actual = {name: np.array([row[name] for row in ratings]) for name in ratings[0]}
    starts = [horse for _, horse in set(zip(races, horse_idx, strict=True))]
    assert actual["races"].tolist() == np.bincount(starts).tolist()
    assert actual["duels"].tolist() == np.bincount(horse_idx).tolist()
    assert actual["duel_wins"].tolist() == np.bincount(horse_idx, wins).tolist()
    assert actual["rating"] == pytest.approx(expected, abs=0.005)
    mean_opponent_rating = (
        np.bincount(horse_idx, actual["rating"][opponent_idx]) / actual["duels"]
    )
    assert actual["opponent_rating"] == pytest.approx(mean_opponent_rating)


def test_matches_reference_on_season_edge_case_and_empty_data(
    spark, small_dir, odd_dir, empty_dir
):
    folders = small_dir, odd_dir, empty_dir
    jobs = (
        lambda path=path: collect_rows(horse_strength_ratings(spark, path))
        for path in folders
    )
    season_ratings, edge_case_ratings, empty_ratings = run_concurrently(spark, *jobs)
    assert_ratings_within_tolerance(
        season_ratings, read_rows(small_dir, "race_entries")
    )
    assert_ratings_within_tolerance(
        edge_case_ratings, read_rows(odd_dir, "race_entries")
    )
    assert empty_ratings == []


def test_tiles_large_field_and_handles_undefeated_horse(spark, monkeypatch):
    monkeypatch.setattr(strength, "_GROUP_RUNNERS", 8)
    rng = random.Random(0)
    fields = [range(1, 150), *(rng.sample(range(1, 300), 4) for _ in range(100))]
    runners = [
        (race, f"horse {horse}", float(rng.randrange(2, 9) if horse else 1))
        for race, field in enumerate(fields)
        for horse in [0, *field, field[0]]
    ]
    card = {"race_date": date(2023, 1, 1), "track_code": "AAA"}
    entries = [
        {
            "entry_id": i,
            **card,
            "race_number": race,
            "horse_name": name,
            "post_official_fin": finish,
        }
        for i, (race, name, finish) in enumerate(runners)
    ]
    entries_df = make_input_df(spark, "race_entries", entries)
    assert_ratings_within_tolerance(
        collect_rows(strength.strength_ratings(entries_df)), entries
    )
    with ScratchSpace(spark, "tiles") as scratch:
        tile_sizes_df = (
            strength._build_tile_participants(entries_df, scratch)
            .groupBy("race", "low", "high")
            .count()
        )
        assert tile_sizes_df.agg(F.max("count")).first()[0] < 40


def test_extra_iterations_do_not_store_extra_tables(spark, monkeypatch):
    card = {"race_date": date(2023, 1, 1), "track_code": "AAA"}
    entries = [
        dict(
            card,
            entry_id=i,
            race_number=i // 3,
            horse_name=name,
            post_official_fin=i % 3 + 1.0,
        )
        for i, name in enumerate("abcbadcde")
    ]
    entries_df = make_input_df(spark, "race_entries", entries)
    original_store = ScratchSpace.store
    store_counts = []

    def count_and_store(scratch, df):
        store_counts[-1] += 1
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", count_and_store)
    for tolerance in (100, 1e-5):
        store_counts.append(0)
        ratings = collect_rows(strength.strength_ratings(entries_df, tolerance))
    assert store_counts[0] == store_counts[1]
    assert_ratings_within_tolerance(ratings, entries)


def test_minimize_falls_back_to_gradient_steps_when_mixing_diverges(spark, monkeypatch):
    def diverging_mixture(products):
        return [1.0] if len(products) == 1 else [5.0, -4.0]

    def compute_gradient(values_df):
        return values_df.select("id", (col("value") - col("id")).alias("slope"))

    monkeypatch.setattr(minimize, "_mixture", diverging_mixture)
    parameters_df = spark.range(3, numPartitions=1).withColumn("curvature", lit(1.25))
    with ScratchSpace(spark, "minimum") as scratch:
        solution = dict(
            minimize.minimize(
                parameters_df, "id", compute_gradient, 0.1, scratch
            ).collect()
        )
    assert solution == pytest.approx({0: 0, 1: 1, 2: 2}, abs=0.1)
