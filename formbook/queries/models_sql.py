"""DuckDB SQL equivalents of the ``models`` queries that require no training."""

from formbook.queries.entries_sql import DESCRIBED_ENTRIES, ENTRY_ODDS_JOIN
from formbook.queries.preprocessing_sql import WITH_FEATURE_CELLS

FAVORITE_BASELINE = f"""
SELECT entry_id, race_key,
    coalesce(morning_line_implied_prob
        / nullif(sum(morning_line_implied_prob) OVER (PARTITION BY race_key), 0), 0) AS pred_prob
FROM ({DESCRIBED_ENTRIES}) JOIN ({ENTRY_ODDS_JOIN}) USING (entry_id)
"""

_RANKER_VECTORS = f"""{WITH_FEATURE_CELLS},
wanted AS (
    SELECT ranker_id, generate_subscripts(inputs, 1) AS place, unnest(inputs, recursive := true)
    FROM saved_rankers
)
SELECT ranker_id, entry_id, race_key, list(element ORDER BY place) AS signal
FROM (
    SELECT ranker_id, entry_id, place, (coalesce(value, fill_value) - center) / spread AS element
    FROM numbers JOIN wanted USING (feature) WHERE category IS NULL
    UNION ALL
    SELECT ranker_id, entry_id, place, (value = category)::INT
    FROM categories JOIN wanted USING (feature) WHERE category IS NOT NULL
) JOIN model_inputs USING (entry_id)
GROUP BY ranker_id, entry_id, race_key
"""

SAVED_RANKER_SCORES = f"""
WITH RECURSIVE signals AS (
    SELECT *, 0 AS depth FROM ({_RANKER_VECTORS})
    UNION ALL
    SELECT ranker_id, entry_id, race_key,
        list(greatest(list_dot_product(weights, signal) + bias, lowest) ORDER BY unit), depth + 1
    FROM signals JOIN (
        SELECT ranker_id, depth, lowest, generate_subscripts(layer.biases, 1) AS unit,
            unnest(layer.weights) AS weights, unnest(layer.biases) AS bias
        FROM (
            SELECT *, if(depth + 1 < layer_count, 0, NULL) AS lowest
            FROM (
                SELECT ranker_id, len(layers) AS layer_count,
                    generate_subscripts(layers, 1) - 1 AS depth, unnest(layers) AS layer
                FROM saved_rankers
            )
        )
    ) USING (ranker_id, depth)
    GROUP BY ranker_id, entry_id, race_key, depth
)
SELECT ranker_id, entry_id, race_key, score,
    share / sum(share) OVER (PARTITION BY ranker_id, race_key) AS pred_prob
FROM (
    SELECT ranker_id, entry_id, race_key, signal[1] AS score,
        exp(signal[1] - max(signal[1]) OVER (PARTITION BY ranker_id, race_key)) AS share
    FROM signals
    JOIN (SELECT ranker_id, len(layers) AS depth FROM saved_rankers) USING (ranker_id, depth)
)
"""
