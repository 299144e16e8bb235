"""Model inputs are read in small file splits, even if the session's split size is larger."""

import pytest

from formbook.queries.models import logistic_win_model
from formbook.queries.preprocessing import design_matrix
from formbook.sources import storage

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = str(32 * 2**20)


@pytest.mark.parametrize("query", [design_matrix, logistic_win_model])
def test_model_inputs_are_read_in_small_splits(
    spark, small_dir, query, set_conf, monkeypatch
):
    set_conf(MAX_PARTITION_BYTES_KEY, "128m")
    set_conf("spark.sql.files.minPartitionNum", "1")
    # This open cost makes each of the four files count as 32 MiB.
    set_conf("spark.sql.files.openCostInBytes", SMALL_SPLIT_BYTES)
    four_files_df = storage.materialize(spark.range(4, numPartitions=4), "four-files")

    def count_splits():
        return four_files_df.select("id").rdd.getNumPartitions()

    def raise_with_split_count(*_, **__):
        raise InterruptedError(count_splits())

    monkeypatch.setattr(storage, "write_table", raise_with_split_count)
    with pytest.raises(InterruptedError, match="^4$"):
        query(spark, small_dir)
    assert count_splits() == 1


@pytest.mark.parametrize(
    ("given", "used"),
    [
        ("134217728b", SMALL_SPLIT_BYTES),
        ("1GB", SMALL_SPLIT_BYTES),
        ("32m", SMALL_SPLIT_BYTES),
        ("16m", "16m"),
        ("4096", "4096"),
    ],
)
def test_small_splits_caps_split_size_and_restores_it_on_exit(
    spark, set_conf, given, used
):
    set_conf(MAX_PARTITION_BYTES_KEY, given)
    with storage.small_splits(spark):
        with storage.small_splits(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == given
