"""Tests for the corpus queries on sample tables, edge-case rows and empty tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from formbook.llm import queries, queries_sql
from tests.llm.corpora import make_edge_case_corpus, write_corpus
from tests.support.tables import assert_same_rows, read_rows

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.WORD_DEDUP_SQL,
    queries.quality_rules: queries_sql.TEXT_COUNTS_SQL,
    queries.url_filter: queries_sql.URL_FILTER_SQL,
    queries.jaccard_join: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.decontamination: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.suffix_array_dedup: queries_sql.BYTE_DEDUP_SQL,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCES_SQL,
}
# Queries that return a row for each document or page.
QUERIES = [
    *(query for query in SQL_BY_QUERY if query is not queries.source_divergence),
    queries.token_files,
    queries.quality_classifier,
    queries.language_id,
    queries.packing,
    queries.sharding,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(medium_dir, query, result_of):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table().to_pylist()
    actual = [
        {name: row[name] for name in expected[0]}
        for row in result_of(query, medium_dir)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_a_result_for_every_edge_case_row(odd_corpus_dir, query, result_of):
    rows = [row for row in result_of(query, odd_corpus_dir) if not row.get("piece")]
    id_counts = Counter(row.get("doc_id", row.get("page_id")) for row in rows)
    assert id_counts == Counter(
        doc_id for doc_id, _ in make_edge_case_corpus(0, very_long=True)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(empty_corpus_dir, query, result_of):
    assert result_of(query, empty_corpus_dir) == []


def test_quality_classifier_accuracy_on_held_out_set(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    rows = queries.quality_classifier(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_language_id_accuracy_on_held_out_set(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    rows = queries.language_id(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    def corrupt_held_out_labels(table_name, column, value, num_folds, held_out_fold):
        rows = read_rows(small_dir, table_name)
        held_out_mask = (
            zlib.crc32(b"%d" % row["doc_id"]) % num_folds == held_out_fold
            for row in rows
        )
        return [
            row | {column: value} if is_held_out else row
            for row, is_held_out in zip(rows, held_out_mask, strict=True)
        ]

    corrupted_dir = write_corpus(
        tmp_path,
        documents=corrupt_held_out_labels("documents", "lang", "xx", 3, 1),
        labels=corrupt_held_out_labels("labels", "quality", 0, 4, 2),
    )
    for query in (queries.quality_classifier, queries.language_id):
        assert_same_rows(query(spark, corrupted_dir), query(spark, small_dir))
