"""Test blending model predictions with the final odds against a NumPy reference."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from formbook.columns import RACE
from formbook.queries.evaluation import SETTLED_THROUGH, market_efficiency_test
from formbook.session import run_concurrently
from tests.support.tables import read_rows, collect_rows, write_tables


def reference_race_matrices(folder):
    """Return a log-probability matrix for each race with a winner, keyed by (model, is_fit).

    The winner is the first row of each matrix.
    """
    entries = {row["entry_id"]: row for row in read_rows(folder, "race_entries")}
    runners_by_race = defaultdict(list)
    matrices = defaultdict(list)
    for prediction in read_rows(folder, "win_predictions"):
        entry, prob = entries.get(prediction["entry_id"]), prediction["pred_prob"]
        odds = entry and entry["post_dollar_odds"] or 0
        if odds > 0 and prob is not None and 0 <= prob <= 1:
            log_probs = np.log([np.clip(prob, 1e-6, 1 - 1e-6), 1 / (odds + 1)])
            runner = entry["post_official_fin"] == 1, entry["entry_id"], log_probs
            runners_by_race[
                prediction["model_name"], *(entry[name] for name in RACE)
            ].append(runner)
    for (model, race_date, *_), runners in runners_by_race.items():
        won, _, log_probs = zip(*sorted(runners, reverse=True), strict=True)
        if won[0]:
            matrices[model, race_date <= SETTLED_THROUGH].append(np.array(log_probs))
    return matrices


def assert_matches_reference(actual, folder):
    matrices = reference_race_matrices(folder)
    assert sorted(row["model_name"] for row in actual) == sorted(
        m for m, is_fit in matrices if is_fit
    )
    for row in actual:
        fit_races, test_races = (
            matrices[row["model_name"], is_fit] for is_fit in (True, False)
        )
        assert (row["fit_races"], row["test_races"]) == (
            len(fit_races),
            len(test_races),
        )
        gradient = weights = np.array([row["model_weight"], row["market_weight"]])
        for log_probs in fit_races:
            probs = np.exp(
                log_probs @ weights - np.logaddexp.reduce(log_probs @ weights)
            )
            gradient = gradient + probs @ log_probs - log_probs[0]
        # With the L2 penalty, the gradient norm bounds the weights' distance from the optimum.
        assert np.hypot(*gradient) < 0.001
        for variant, coefs in {
            "model": [1, 0],
            "market": [0, 1],
            "blend": weights,
        }.items():
            losses = [
                np.logaddexp.reduce(log_probs @ coefs) - log_probs[0] @ coefs
                for log_probs in test_races
            ]
            assert row[f"{variant}_loss"] == (
                pytest.approx(np.mean(losses)) if test_races else None
            )


def test_matches_reference_on_season_edge_case_and_empty_data(
    spark, medium_dir, odd_dir, empty_dir
):
    folders = medium_dir, odd_dir, empty_dir
    jobs = (
        lambda path=path: collect_rows(market_efficiency_test(spark, path))
        for path in folders
    )
    results = run_concurrently(spark, *jobs)
    assert len(results[0]) == 5
    for actual, folder in zip(results, folders, strict=True):
        assert_matches_reference(actual, folder)


def test_only_models_with_signal_beyond_the_market_get_weight(
    spark, tmp_path, split_hot_keys
):
    rng = np.random.default_rng(0)
    entries = []
    predictions = []
    for race in range(400):
        public_signal, private_signal, noise = rng.normal(size=(3, 6 if race else 900))
        winner = np.argmax(
            public_signal + private_signal + rng.gumbel(size=len(public_signal))
        )
        race_date = date(2023, 11, 30) if race < 300 else date(2023, 12, 1)
        for i, odds in enumerate(np.exp(4 - public_signal)):
            entry = {
                "entry_id": len(entries),
                **dict(zip(RACE, (race_date, "AAA", race), strict=True)),
            }
            finish = 1.0 if i == winner else 2.0
            entries.append(
                entry | {"post_official_fin": finish, "post_dollar_odds": odds}
            )
            probs = {
                "informed": np.exp(private_signal[i] - 6),
                "noise": np.exp(noise[i] - 6),
            }
            if race < 50:
                probs |= {"cheat": float(i == winner), "constant": 0.5}
            predictions += [
                entry | {"model_name": name, "pred_prob": p}
                for name, p in probs.items()
            ]
    folder = write_tables(tmp_path, race_entries=entries, win_predictions=predictions)

    results = {
        row["model_name"]: row
        for row in collect_rows(market_efficiency_test(spark, folder))
    }
    assert_matches_reference(list(results.values()), folder)
    weights = [
        results[name]["model_weight"] for name in ("informed", "noise", "constant")
    ]
    assert weights == pytest.approx([1, 0, 0], abs=0.2)
    assert results["informed"]["blend_loss"] < 0.9 * results["informed"]["market_loss"]
