"""Encode features as numeric vectors for the models. Fit on training rows only."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    avg,
    coalesce,
    concat,
    concat_ws,
    count,
    crc32,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    try_element_at,
    when,
)

from formbook.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from formbook.features.table import check_no_target_leakage
from formbook.operators.medians import ColumnSummary, summarize_columns
from formbook.operators.running import (
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.session import run_concurrently
from formbook.sources.storage import create_local_df

MISSING = "missing"

SCALING_SCHEMA = """
    feature string, column_idx int, null_rows bigint, median_value double, mean_value double,
    scale_value double, train_null_share double"""


class FeatureScaling(NamedTuple):
    """Imputation and standardisation parameters for one numeric feature."""

    feature: str
    column_idx: int
    null_rows: int
    median_value: float
    mean_value: float
    scale_value: float
    train_null_share: float


@dataclass(frozen=True)
class DesignColumn:
    """One design matrix column: a standardised numeric feature or a ``category`` indicator."""

    feature: str
    category: str | None = None
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}_{self.category}"
        )

    @property
    def value_if_null(self) -> float:
        """The encoded value when the feature is null."""
        if self.category is None:
            return (self.fill_value - self.center) / self.spread
        return float(self.category == MISSING)


class DesignMatrix(Transformer):
    """Adds a ``features`` array of the design ``columns``, with their names in its metadata."""

    def __init__(self, columns: Sequence[DesignColumn]):
        super().__init__()
        check_no_target_leakage([column.feature for column in columns])
        self.columns = tuple(columns)

    @property
    def names(self) -> list[str]:
        """The column names in vector order."""
        return [column.name for column in self.columns]

    @cached_property
    def vector(self) -> Column:
        return concat(
            array().cast("array<double>"), *map(_values, _stretches(self.columns))
        )

    @cached_property
    def sparse(self) -> SparseDesignMatrix:
        """The sparse version of this design matrix, for use by learners."""
        return SparseDesignMatrix(self.columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = dataset.withColumn("features", self.vector)
        return encoded.withMetadata("features", {"names": self.names})


class SparseDesignMatrix(DesignMatrix):
    """Adds ``features`` as sparse vectors, which store one value per feature.

    Numeric columns come first, as in any fitted design matrix. ``order`` holds each column's index
    in the original ``columns`` argument.
    """

    def __init__(self, columns: Sequence[DesignColumn]):
        self.order = sorted(
            range(len(columns)), key=lambda i: columns[i].category is not None
        )
        super().__init__([columns[index] for index in self.order])

    @cached_property
    def vector(self) -> Column:
        numeric_arrays = [array().cast("array<double>")]
        one_hot_indices = []
        offset = 0
        for stretch in _stretches(self.columns):
            if stretch[0].category is None:
                numeric_arrays.append(_values(stretch))
            else:
                one_hot_indices.append(_one_hot_index(stretch, offset))
            offset += len(stretch)
        return struct(
            concat(*numeric_arrays).alias("numbers"),
            array(*one_hot_indices).cast("array<int>").alias("ones"),
            lit(len(self.columns)).alias("width"),
        )


def _stretches(columns: Sequence[DesignColumn]) -> Iterator[list[DesignColumn]]:
    """Yield runs of consecutive numeric columns, or of one feature's distinct category indicators."""
    for _, group in groupby(columns, lambda col: col.category is None or col.feature):
        columns_by_name = {}
        for column in group:
            if column.name in columns_by_name:
                yield list(columns_by_name.values())
                columns_by_name = {}
            columns_by_name[column.name] = column
        yield list(columns_by_name.values())


def _values(stretch: Sequence[DesignColumn]) -> Column:
    """Encode a run of columns as a dense array. Any number of indicators needs only one lookup."""
    if stretch[0].category is None:
        imputed = ((coalesce(col.feature, lit(col.fill_value)), col) for col in stretch)
        return array(*((value - col.center) / col.spread for value, col in imputed))
    categories = from_json(
        lit(json.dumps([col.category for col in stretch])), "array<string>"
    )
    position = array_position(
        categories, _category_or_missing(stretch[0].feature)
    ).cast("int")
    one_hot = array_insert(array_repeat(lit(0.0), len(stretch) - 1), position, 1.0)
    return when(position > 0, one_hot).otherwise(array_repeat(lit(0.0), len(stretch)))


def _one_hot_index(stretch: Sequence[DesignColumn], offset: int) -> Column:
    """Return the index of the active indicator, numbered from ``offset``, or -1 if none is set.

    Spark map lookups are linear scans, so the categories are hashed into many small maps.
    """
    buckets = [{} for _ in stretch]
    for index, col in enumerate(stretch, offset):
        buckets[zlib.crc32(col.category.encode()) % len(buckets)][col.category] = index
    category = _category_or_missing(stretch[0].feature)
    bucket_id = (crc32(category.cast("binary")) % len(buckets)).cast("int")
    index_map = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")[
        bucket_id
    ]
    return coalesce(try_element_at(index_map, category), lit(-1))


def fit_design_matrix(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DesignMatrix:
    """Fit a design matrix: standardised numeric features, then one indicator per ``train`` category."""
    scalings, categories = run_concurrently(
        train.sparkSession,
        lambda: fit_scalings(train, numeric),
        lambda: _count_categories(train, categorical).collect(),
    )
    numeric_columns = [
        DesignColumn(
            scaling.feature,
            None,
            scaling.median_value,
            scaling.mean_value,
            scaling.scale_value,
        )
        for scaling in scalings
    ]
    indicators = [
        DesignColumn(categorical[i], category) for i, category, _ in sorted(categories)
    ]
    return DesignMatrix([*numeric_columns, *indicators])


def fit_scalings(
    train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES
) -> list[FeatureScaling]:
    """Compute each feature's median, and its mean and population stddev after median imputation.

    All-null features are omitted, and constant features get a scale of 1.
    """
    return [
        _build_scaling(i, summary)
        for i, summary in enumerate(summarize_columns(train, numeric))
    ]


def _build_scaling(index: int, summary: ColumnSummary) -> FeatureScaling:
    row_count = summary.values + summary.nulls
    null_share = summary.nulls / row_count
    mean, scale = summary.median, 1.0
    if summary.distinct > 1:
        # The imputed column is the non-null values plus repeated medians, so no second pass is needed.
        delta = summary.median - summary.mean
        mean = summary.mean + delta * null_share
        variance = (
            summary.squared_deviations / row_count
            + delta * delta * null_share * (1 - null_share)
        )
        scale = math.sqrt(variance) or 1.0
    return FeatureScaling(
        summary.name, index, summary.nulls, summary.median, mean, scale, null_share
    )


def build_category_vocabulary(
    train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return one row per feature and category, with its row count and indicator index."""
    ordering = RowOrdering(("feature_no", "category"))
    counts = _count_categories(train, categorical)
    measures = {"place": RunningSum(lit(1))}
    feature = lit(list(categorical))[F.col("feature_no")]
    return with_running_measures(
        counts, (), measures, ordering, WindowScope.THROUGH_ROW
    ).select(
        feature.alias("feature"),
        "category",
        concat_ws("_", feature, "category").alias("column_name"),
        (F.col("place") - 1).cast("int").alias("indicator_idx"),
        "train_rows",
    )


def _count_categories(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    exploded = posexplode(
        array(*map(_category_or_missing, categorical)).cast("array<string>")
    )
    categories = train.select(exploded.alias("feature_no", "category"))
    return categories.groupBy("feature_no", "category").agg(
        count("*").alias("train_rows")
    )


def _category_or_missing(feature: str) -> Column:
    return coalesce(F.col(f"`{feature}`").cast("string"), lit(MISSING))


def compute_feature_shift(
    df: DataFrame, scalings: Sequence[FeatureScaling]
) -> DataFrame:
    """Compute the mean shift per feature and ``split``, in training standard deviations."""
    scalings_df = create_local_df(df.sparkSession, scalings, SCALING_SCHEMA)
    feature_values = array(*(scaling.feature for scaling in scalings)).cast(
        "array<double>"
    )
    null_share = F.col("null_share")
    split_mean = F.col("mean_with_zeros") + null_share * F.col("median_value")
    return (
        df.select("split", posexplode(feature_values).alias("column_idx", "value"))
        .groupBy("split", "column_idx")
        .agg(
            avg(isnull("value").cast("int")).alias("null_share"),
            avg(coalesce("value", lit(0.0))).alias("mean_with_zeros"),
        )
        .join(scalings_df, "column_idx")
        .select(
            "feature",
            "split",
            "null_share",
            "train_null_share",
            split_mean.alias("split_mean"),
            ((split_mean - F.col("mean_value")) / F.col("scale_value")).alias(
                "mean_shift"
            ),
        )
    )
