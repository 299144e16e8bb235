"""DuckDB SQL equivalents of the ``preprocessing`` queries."""

from formbook.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from formbook.queries.history_sql import PRE_RACE_MODEL_INPUTS

# Shared CTEs that unpivot the model inputs to one row per entry and feature, fit the scaling
# parameters and vocabulary on the training rows, and assemble the feature vectors.
WITH_FEATURE_CELLS = f"""
WITH model_inputs AS MATERIALIZED ({PRE_RACE_MODEL_INPUTS}),
numbers AS (
    SELECT entry_id, split, unnest({list(NUMERIC_FEATURES)}) AS feature,
        unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
    FROM model_inputs
),
categories AS (
    SELECT entry_id, split, unnest({list(CATEGORICAL_FEATURES)}) AS feature,
        unnest([{", ".join(f"coalesce({name}, 'missing')" for name in CATEGORICAL_FEATURES)}])
            AS value
    FROM model_inputs
),
scalings AS (
    SELECT feature,
        (row_number() OVER (ORDER BY list_position({list(NUMERIC_FEATURES)}, feature)) - 1)::INT
            AS column_idx,
        count(*) - count(value) AS null_rows,
        median_value,
        avg(coalesce(value, median_value)) AS mean_value,
        if(min(value) = max(value), 1, stddev_pop(coalesce(value, median_value))) AS scale_value,
        avg((value IS NULL)::INT) AS train_null_share
    FROM numbers JOIN (
        SELECT feature, median(value) AS median_value FROM numbers
        WHERE split = 'train' AND value IS NOT NULL
        GROUP BY feature
    ) USING (feature)
    WHERE split = 'train'
    GROUP BY feature, median_value
),
vocabulary AS (
    SELECT feature, value AS category, feature || '_' || value AS column_name,
        (row_number() OVER (
            ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature), value) - 1)::INT
            AS indicator_idx,
        count(*) AS train_rows
    FROM categories
    WHERE split = 'train'
    GROUP BY feature, value
),
vectors AS (
    SELECT entry_id, list(element ORDER BY block, place) AS features
    FROM (
        SELECT entry_id, 0 AS block, column_idx AS place,
            (coalesce(value, median_value) - mean_value) / scale_value AS element
        FROM numbers JOIN scalings USING (feature)
        UNION ALL
        SELECT entry_id, 1, indicator_idx, (value = category)::INT
        FROM categories JOIN vocabulary USING (feature)
    )
    GROUP BY entry_id
)
"""

NUMERIC_PREPROCESSING_FIT = f"""{WITH_FEATURE_CELLS}
SELECT * EXCLUDE (train_null_share) FROM scalings
"""

CATEGORY_VOCABULARY = f"{WITH_FEATURE_CELLS} SELECT * FROM vocabulary"

FEATURE_SHIFT_BY_SPLIT = f"""{WITH_FEATURE_CELLS}
SELECT feature, split, avg((value IS NULL)::INT) AS null_share, train_null_share,
    avg(coalesce(value, median_value)) AS split_mean,
    (split_mean - mean_value) / scale_value AS mean_shift
FROM numbers JOIN scalings USING (feature)
WHERE split <> 'train'
GROUP BY feature, split, train_null_share, mean_value, scale_value
"""

DESIGN_MATRIX = f"""{WITH_FEATURE_CELLS}
SELECT entry_id, split, won, features FROM model_inputs JOIN vectors USING (entry_id)
"""

RACE_GROUPS = f"""{WITH_FEATURE_CELLS}
SELECT race_key, split, count(*)::INT AS field_size, list(entry_id ORDER BY entry_id) AS entry_ids,
    list(features ORDER BY entry_id) AS features, (max(place) FILTER (won = 1))::INT AS winner_idx
FROM (
    SELECT *, row_number() OVER (PARTITION BY race_key ORDER BY entry_id) - 1 AS place
    FROM model_inputs JOIN vectors USING (entry_id)
)
GROUP BY race_key, split
"""
