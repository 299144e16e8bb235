"""Sparse design vectors yield the same models as dense ones, at a size independent of cardinality."""

import pickle

import numpy as np
import pytest
from pyspark.sql.functions import col
from formbook.models.preprocessing import fit_design_matrix
from formbook.models.sparse import SparseRows
from formbook.sources.storage import create_local_df

SCHEMA = "entry_id long, race_key string, won int, age double, equip string, sex string"


def make_synthetic_entries(spark, num_rows, kinds):
    """Generate six-runner races where age, some equipment values and one sex predict a win."""
    rng = np.random.default_rng(2)
    age = rng.normal(size=num_rows)
    sex = rng.choice(["F", "G", "é", None], num_rows)
    equip = rng.permutation(num_rows) % kinds
    strength = (
        age + (equip % 3 == 0) + 2 * (sex == "G") + rng.gumbel(size=num_rows)
    ).reshape(-1, 6)
    won = (strength == strength.max(axis=1, keepdims=True)).ravel().astype(int)
    rows = (
        (i, f"race {i // 6}", won[i], age[i], f"kit {equip[i]}", sex[i])
        for i in range(num_rows)
    )
    return create_local_df(spark, rows, SCHEMA).repartition(2)


def column(df, name):
    return df.orderBy("entry_id").toArrow()[name].combine_chunks()


@pytest.fixture(scope="module")
def entries(spark):
    return make_synthetic_entries(spark, 1200, kinds=400)


@pytest.fixture(scope="module")
def design(entries):
    """Fit a design matrix too wide to densify for matrix products, leaving some categories unseen."""
    return fit_design_matrix(
        entries.where(col("entry_id") < 600), ["age"], ["equip", "sex"]
    )


def test_narrow_rows_are_densified_and_unseen_categories_encode_as_zeros():
    rows = SparseRows(
        np.array([[5.0], [6.0], [7.0]]), np.array([[-1, 3], [2, -1], [-1, -1]]), 4
    )
    assert rows.dense_if_narrow().tolist() == [[5, 0, 0, 1], [6, 0, 1, 0], [7, 0, 0, 0]]
    assert rows[np.arange(0)].dense_if_narrow().shape == (0, 4)
