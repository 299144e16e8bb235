"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from formbook.sources.storage import create_local_df

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 ... !!",
    "Ünï cödé  İß 漢字 \U0001f40e\u0085 nul\x00byte  it's\n\nover ",
    "x" * 5000,
    "again " * 400,
]

# Column names that the operators use internally, plus some that need quoting.
RESERVED_COLUMN_NAMES = (
    "row _result text_hash score Shard rank kept spans removed host a.b c`d".split()
)

_COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(folder, **tables):
    """Write the corpus tables as Parquet, each with the reserved columns. Omitted ones are empty."""
    for name, columns in _COLUMNS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        for reserved_name in RESERVED_COLUMN_NAMES:
            table = table.append_column(
                reserved_name, pa.repeat(reserved_name, len(table))
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def split_words(text, lower=False):
    text = (text or "").translate(_ASCII_LOWER_TABLE) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def make_edge_case_corpus(seed, very_long=False):
    """Generate exact and near duplicates, shared passages, edge cases, and duplicate rows/ids."""
    rng = random.Random(seed)
    passages = [random_words(rng, rng.choice([12, 13, 14, 60, 300])) for _ in range(10)]
    word_lists = [
        random_words(rng, 3000),
        *(random_words(rng, 40, vocabulary=2) for _ in range(25)),
    ]
    for _ in range(40):
        filler = [random_words(rng, rng.randrange(30)) for _ in range(2)]
        word_lists.append(
            filler[0] + rng.choice(passages) + filler[1] + rng.choice(passages)
        )
    for _ in range(110):
        word_lists.append(
            apply_random_edits(rng, rng.choice(word_lists), rng.choice([0, 1, 2, 5]))
        )
    texts = [
        "".join(w + rng.choice(["  ", "\n", " ", " "]) for w in words)
        for words in word_lists
    ]
    texts += [texts[30].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    if very_long:
        texts += [" ".join(random_words(rng, 100_000)), "y" * 300_000]
    rows = list(zip(rng.sample(range(-50, 10**6), len(texts)), texts, strict=True))
    rows += [
        *rows[28:33],
        (rows[40][0], texts[41]),
        (None, texts[50]),
        (None, "on its own"),
    ]
    rng.shuffle(rows)
    return rows
