"""Wide-row stages keep generated code JIT-compilable and restore the session config afterwards."""

import pytest

from formbook.models import shards
from formbook.queries.models import rolling_retrain_backtest
from formbook.sources import storage

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def stop_with_limit(rows, *_, **__):
    raise InterruptedError(rows.sparkSession.conf.get(HUGE_METHOD_LIMIT_KEY))


def test_training_rows_are_encoded_with_lowered_huge_method_limit(
    spark, set_conf, monkeypatch
):
    set_conf(HUGE_METHOD_LIMIT_KEY, "60000")
    monkeypatch.setattr(type(spark.range(9)), "mapInArrow", stop_with_limit)
    with pytest.raises(InterruptedError, match="^8000$"):
        shards.ShardedDataset(spark.range(9))
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "60000"


def test_huge_method_limit_is_restored_when_last_context_exits(spark, set_conf):
    set_conf(HUGE_METHOD_LIMIT_KEY, "60000")
    with storage.wide_rows(spark):
        with storage.wide_rows(spark):
            pass
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "60000"
