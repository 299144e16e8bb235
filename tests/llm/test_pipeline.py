import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import struct
from formbook.llm.language_id import LanguageSettings, fit_language_identifier
from formbook.llm.quality_classifier import ClassifierSettings, fit_quality_classifier
from formbook.llm.quality_rules import apply_quality_rules
from formbook.llm.queries import URL_RULES
from formbook.llm.sharding import shuffle_into_shards
from formbook.llm.substring_dedup import remove_repeated_passages
from formbook.llm.suffix_dedup import remove_repeated_bytes
from formbook.llm.url_filter import filter_urls, create_rule_table
from formbook.session import run_concurrently
from formbook.sources.storage import exists
from tests.llm.corpora import RESERVED_COLUMN_NAMES


def test_operators_overwrite_only_their_output_columns(spark, odd_corpus_dir):
    docs, labels, pages = (
        spark.read.parquet(f"{odd_corpus_dir}/{name}.parquet")
        for name in ("documents", "labels", "pages")
    )
    fast_settings = ClassifierSettings(hash_bits=10, epochs=1)
    operators = {
        "kept": lambda: apply_quality_rules(docs),
        "Shard": lambda: shuffle_into_shards(docs, 3),
        "score": lambda: fit_quality_classifier(
            docs, labels, settings=fast_settings
        ).score(docs),
        "score spans": lambda: fit_language_identifier(
            docs, LanguageSettings(min_steps=1)
        ).identify(docs),
        "removed": lambda: remove_repeated_passages(docs),
        "kept removed": lambda: remove_repeated_bytes(docs),
        "host": lambda: filter_urls(pages, create_rule_table(spark, URL_RULES)),
    }
    for overwritten_cols, result in zip(
        operators, run_concurrently(spark, *operators.values()), strict=True
    ):
        assert len({name.lower() for name in result.columns}) == len(result.columns)
        row = result.select(struct("*")).first()[0].asDict()
        assert {name for name in RESERVED_COLUMN_NAMES if row.get(name) != name} == set(
            overwritten_cols.split()
        )
