"""Bootstrap confidence intervals for a model's ROI and its lift over the favorite baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.evaluation.betting import DEFAULT_STAKE, bet_return
from formbook.evaluation.predictions import MODEL_KEY
from formbook.functions.racing import race_key, won
from formbook.operators.bootstrap import BootstrapSettings, bootstrap_means


def bootstrap_lift_intervals(
    picks: DataFrame,
    favorites: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    stake: float = DEFAULT_STAKE,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Compute bootstrap confidence intervals for ``roi``, ``roi_gain`` and ``win_rate_gain``.

    Both inputs are outputs of ``select_top_picks``. Gains over the favorite are computed per race
    before resampling (a paired bootstrap), so noise shared by the model and the favorite cancels.
    """
    race_key_col = race_key().alias("race_key")
    roi = bet_return(stake) / stake
    baseline = favorites.select(
        race_key_col, roi.alias("favorite_roi"), won().alias("favorite_won")
    )
    metrics = {
        "roi": col("roi"),
        "roi_gain": col("roi") - col("favorite_roi"),
        "win_rate_gain": col("won") - col("favorite_won"),
    }
    metric_values = (
        picks.select(*by, race_key_col, roi.alias("roi"), won().alias("won"))
        .join(baseline, "race_key")
        .withColumns(metrics)
        .unpivot(list(by), list(metrics), "measure", "value")
    )
    intervals = bootstrap_means(metric_values, [*by, "measure"], "value", settings)
    return intervals.withColumnRenamed("size", "n_races")
