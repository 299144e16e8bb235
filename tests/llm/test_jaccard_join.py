import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from formbook.llm import jaccard_join
from formbook.llm.components import connected_components
from formbook.llm.frames import KeySalter
from formbook.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from formbook.llm.ngram_sets import build_ngram_sets
from formbook.session import run_concurrently
from formbook.sources.storage import ScratchSpace, create_local_df
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_words,
    split_words,
    make_edge_case_corpus,
)


def shingles(text, size=5):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def reference_similar_pairs(sets, percent=80):
    pairs = combinations({shingle_set for shingle_set in sets if shingle_set}, 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(rows, size=5, percent=80):
    doc_shingles = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    distinct_sets = {shingle_set for _, shingle_set in doc_shingles}
    components = reference_connected_components(
        distinct_sets, reference_similar_pairs(distinct_sets, percent)
    )
    for doc_id, shingle_set in doc_shingles:
        member_ids = (
            i
            for i, other in doc_shingles
            if i is not None and other in components[shingle_set]
        )
        yield doc_id, len(shingle_set), (
            min(member_ids, default=None) if shingle_set else doc_id
        )


def collect_duplicate_groups(docs, **options):
    groups = find_near_duplicate_groups(docs, **options)
    return Counter(
        map(tuple, groups.select("doc_id", "n_shingles", "component_id").collect())
    )


@pytest.mark.parametrize("runs_per_tree", [jaccard_join.RUNS_PER_TREE, 200])
def test_duplicate_groups_match_brute_force(spark, runs_per_tree):
    rows = make_edge_case_corpus(runs_per_tree)
    actual = collect_duplicate_groups(
        documents(spark, rows), runs_per_tree=runs_per_tree
    )
    assert actual == Counter(reference_duplicate_groups(rows))


def test_finds_matches_across_many_small_prefix_trees(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(3, 9), 24))) for n in range(300)
    ]
    actual = collect_duplicate_groups(
        documents(spark, rows), ngram=1, percent=60, runs_per_tree=300
    )
    assert actual == Counter(reference_duplicate_groups(rows, 1, 60))


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(0), 200)
    ranges = [(0, 54), (0, 44), (100, 154), (100, 143)]
    rows = [(n, " ".join(words[start:end])) for n, (start, end) in enumerate(ranges)]
    expected = [(0, 50, 0), (1, 40, 0), (2, 50, 2), (3, 39, 3)]
    assert collect_duplicate_groups(documents(spark, rows)) == Counter(expected)


@pytest.fixture
def visits(monkeypatch):
    """Record the number of planned visits in each prefix forest traversal."""
    counts = []
    original_walk = jaccard_join._PrefixForest._walk

    def counting_walk(forest, sets, planned_visits, *args):
        counts.append(planned_visits.count())
        return original_walk(forest, sets, planned_visits, *args)

    monkeypatch.setattr(jaccard_join._PrefixForest, "_walk", counting_walk)
    return counts


def make_templated_rows(count, stock, chosen, words):
    """Generate rows whose texts join passages sampled from a shared pool, in random order."""
    rng = random.Random(0)
    passages = [" ".join(random_words(rng, words)) for _ in range(stock)]
    return [
        (n, " ".join(rng.sample(passages, rng.choice(chosen)))) for n in range(count)
    ]


def test_large_near_duplicate_group_needs_fewer_visits_than_rows(spark, visits):
    rng = random.Random(2)
    original = random_words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, original, 2))) for n in range(1000)]
    actual = collect_duplicate_groups(documents(spark, rows), runs_per_tree=4000)
    assert {component for _, _, component in actual} == {0}
    assert sum(visits) < len(rows)


def test_visit_count_grows_subquadratically_on_templated_texts(spark):
    def count_planned_visits(num_docs):
        docs = documents(
            spark, make_templated_rows(num_docs, stock=60, chosen=[8], words=40)
        )
        with ScratchSpace(spark, "visits") as scratch:
            sets = build_ngram_sets(docs, 5, 80, scratch).distinct
            forest = jaccard_join._PrefixForest(sets, 80, 2**13, scratch)
            planners = forest._visits_of_envoys, forest._visits_of_outsiders
            return sum(planner(forest._sets).count() for planner in planners)

    small_count, large_count = run_concurrently(
        spark, lambda: count_planned_visits(1000), lambda: count_planned_visits(4000)
    )
    assert large_count < 7 * small_count


def test_finds_all_similar_pairs_on_long_paths(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SPARED_VISITS", 0)
    monkeypatch.setattr(jaccard_join, "_RUNS_PER_STEP", 0.2)
    monkeypatch.setattr(jaccard_join, "_LONGEST_PATH", 4)
    rows = make_templated_rows(250, stock=30, chosen=[1, 2, 3, 4, 5, 6], words=6)
    docs = documents(spark, rows)
    options = {"ngram": 2, "percent": 45, "runs_per_tree": 600}
    groups, pairs = run_concurrently(
        spark,
        lambda: collect_duplicate_groups(docs, **options),
        lambda: similar_pairs(docs, **options).pairs,
    )
    assert groups == Counter(reference_duplicate_groups(rows, 2, 45))
    id_by_set = {shingles(text, 2): doc_id for doc_id, text in reversed(rows)}
    expected_pairs = sorted(
        sorted([id_by_set[a], id_by_set[b]])
        for a, b in reference_similar_pairs(id_by_set, 45)
    )
    assert (
        sorted([row.left_id, row.right_id] for row in pairs.collect()) == expected_pairs
    )


def test_similar_pairs_returns_all_matches_between_distinct_sets(spark):
    rows = list(enumerate(text for _, text in make_edge_case_corpus(3)))
    id_by_set = {shingles(text): doc_id for doc_id, text in reversed(rows)}
    result = similar_pairs(documents(spark, rows), percent=50, runs_per_tree=500)
    expected_pairs = [
        (*sorted([id_by_set[a], id_by_set[b]]), len(a & b), len(a | b))
        for a, b in reference_similar_pairs(id_by_set, 50)
    ]
    assert sorted(map(tuple, result.pairs.collect())) == sorted(expected_pairs)
    members = {row.doc_id: row.representative_id for row in result.members.collect()}
    assert members == {
        n: id_by_set[shingles(text)] if shingles(text) else n for n, text in rows
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(random_words(random.Random(0), 80))
    expected = [
        (3, text),
        (7, "said twice"),
        (None, "no id"),
        (8, None),
        (9, " "),
        (9, " "),
    ]
    duplicates = [
        (5, text + " more"),
        (None, text),
        (7, "said twice"),
        (10, "SAID  twice"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, expected + duplicates))
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)


def test_tie_breaking_is_independent_of_row_order(spark):
    def deduplicate(notes):
        rows = [(1, "said several times", note) for note in notes]
        docs = create_local_df(
            spark, rows, "doc_id long, text string, _place string"
        ).coalesce(1)
        return drop_near_duplicates(docs).collect()

    forward_result, reversed_result = run_concurrently(
        spark, lambda: deduplicate("abcd"), lambda: deduplicate("dcba")
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(60)] + [(999, n) for n in range(100, 400)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    edges_df = create_local_df(
        spark, [*edges, *edges[:5], (-1, -1), (-2, None)], "a long, b long"
    )
    with ScratchSpace(spark, "components") as scratch:
        labels = dict(connected_components(edges_df, scratch).collect())
    components = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert components == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(label in components[node] for node, label in labels.items())


def test_key_salter_splits_skewed_key_and_replicates_rows_to_every_salt(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2400, 0, id) AS key")
    with ScratchSpace(spark, "parts") as scratch:
        salter = KeySalter(skewed_df, "key", lit(1), 4, scratch)
        salted_counts = (
            salter.deal(["id"], "task").groupBy("key", "task").count().collect()
        )
        replicas = salter.copy(skewed_df.select("key").distinct(), "task").collect()
    assert max(size for _, _, size in salted_counts) < 16
    assert len(replicas) == len(set(replicas)) == 600 + 600
    assert {(key, task) for key, task, _ in salted_counts} <= set(map(tuple, replicas))
