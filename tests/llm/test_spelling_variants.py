import random
import re
import string
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from formbook.llm import spelling_variants
from formbook.llm.fm_index import FmIndex
from formbook.llm.spelling_variants import (
    VariantSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from formbook.sources.storage import ScratchSpace, create_local_df
from tests.llm.corpora import documents
from tests.support.tables import assert_same_rows, read_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def are_spelling_variants(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    positions = range(len(longer) if len(longer) == len(shorter) + 1 else 0)
    return any(longer[:pos] + longer[pos + 1 :] == shorter for pos in positions)


def reference_tokenize(text):
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def reference_spelling_variants(words, config=VariantSettings()):
    counts = Counter(word for word in words if len(word) >= config.min_length)
    counts, rows = {word: n for word, n in counts.items() if n >= config.min_count}, {}
    for word, n in sorted(counts.items(), key=lambda pair: -pair[1]):
        neighbors = sorted(
            (-counts[other], other)
            for other in counts
            if are_spelling_variants(word, other)
        )
        form = (
            neighbors[0][1]
            if neighbors and -neighbors[0][0] >= config.min_ratio * n
            else None
        )
        links = {
            "word": word,
            "form": form,
            "root": rows[form]["root"] if form else word,
        }
        rows[word] = links | {
            "n": n,
            "n_near": len(neighbors),
            "form_n": counts.get(form),
        }
    return list(rows.values())


def make_words_df(spark, words):
    return create_local_df(
        spark, ([word] for word in words), "word string"
    ).repartition(3)


@given(
    st.lists(
        st.text("abé\0\U0001f40e", min_size=1, max_size=5), unique=True, max_size=40
    ),
    st.lists(st.text("abéz\0", max_size=6), max_size=20),
)
@settings(deadline=None, max_examples=200)
def test_fm_index_finds_exactly_the_words_at_edit_distance_one(words, extra_queries):
    queries = [*words, *extra_queries]
    matches = FmIndex(words).near(queries)
    pairs = product(enumerate(queries), enumerate(words))
    assert list(zip(*matches, strict=True)) == [
        (q, w) for (q, a), (w, b) in pairs if are_spelling_variants(a, b)
    ]


@pytest.mark.parametrize("shard_words", [20_000, 12])
def test_variant_groups_match_brute_force(spark, shard_words):
    rng = random.Random(1)
    spellings = ("".join(rng.choices("abÿ", k=rng.randrange(1, 8))) for _ in range(500))
    words = [word for word in spellings for _ in range(rng.choice([1, 2, 2, 5, 9, 30]))]
    config = VariantSettings(
        min_length=1, min_count=2, min_ratio=2, shard_words=shard_words
    )
    grouped = group_spelling_variants(make_words_df(spark, [*words, None, ""]), config)
    assert_same_rows(grouped, reference_spelling_variants(words, config))


def test_handles_ties_thresholds_and_transitive_variants(spark):
    # The misspellings are synthetic.
    counts = {
        "stables": 3125,
        "stable": 625,
        "stible": 125,
        "stibble": 25,
        "stibblé": 5,
    }
    counts |= {"gallop": 25, "gallap": 25, "gallup": 5, "saddle": 24, "sadddle": 5}
    counts |= {"bridle": 50, "birdle": 5, "bridel": 4, "bride": 500}
    grouped = group_spelling_variants(
        make_words_df(spark, Counter(counts).elements())
    ).collect()
    links = {row.word: (row.form, row.root, row.n_near) for row in grouped}
    assert links["stibblé"] == ("stibble", "stables", 1)
    assert links["gallup"] == ("gallap", "gallap", 2)
    assert links["sadddle"] == (None, "sadddle", 1)
    assert links["birdle"] == (None, "birdle", 0)
    assert links.keys() == counts.keys() - {"bridel", "bride"}


def test_block_size_is_bounded_for_words_with_a_common_prefix(spark):
    suffixes = map("".join, product("abcde", repeat=5))
    vocabulary = make_words_df(spark, (f"thoroughbred{suffix}" for suffix in suffixes))
    with ScratchSpace(spark, "blocks") as scratch:
        blocks = spelling_variants._blocks(
            vocabulary.withColumn("n", lit(1)), 100, scratch
        )
        assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] <= 100


def test_lowercases_only_ascii_letters(spark):
    docs = documents(spark, [(1, "ÉCOLE d'Été×2 StraßeĀx"), (2, None), (None, "Of")])
    actual = Counter(map(tuple, extract_word_occurrences(docs).collect()))
    words = "École", "d", "Été×", "straße", "x"
    assert actual == Counter([*((1, word) for word in words), (None, "of")])


def test_groups_edge_case_and_very_long_words(spark, odd_corpus_dir):
    config = VariantSettings(min_length=1, min_count=1)
    long_words = ["ab" * 400 + suffix for suffix in "cd"]
    docs = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    words = (
        extract_word_occurrences(docs)
        .select("word")
        .union(make_words_df(spark, long_words))
    )
    texts = (row["text"] for row in read_rows(odd_corpus_dir, "documents"))
    expected = reference_spelling_variants(
        [*long_words, *(word for text in texts for word in reference_tokenize(text))],
        config,
    )
    assert_same_rows(group_spelling_variants(words, config), expected)


def test_empty_input_returns_no_rows_with_expected_columns(spark):
    grouped = group_spelling_variants(extract_word_occurrences(documents(spark, [])))
    assert grouped.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert grouped.isEmpty()
