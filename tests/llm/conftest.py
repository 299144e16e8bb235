import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from formbook.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, load_default_encoding
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def encoding(spark):
    return load_default_encoding(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write synthetic tables with nulls in every column, duplicate rows and ids, and long texts."""
    rows = list(enumerate(make_edge_case_corpus(0, very_long=True)))
    languages = ["aa", "aa", "bb", None]
    urls = ["http://a.net/", "://", "no url", None]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            {"doc_id": i, "text": text, "lang": languages[n % 4]}
            for n, (i, text) in rows
        ],
        labels=[{"doc_id": i, "quality": [0, 1, None][n % 3]} for n, (i, _) in rows],
        pages=[
            {"page_id": i, "url": urls[n % 4], "html": text} for n, (i, text) in rows
        ],
        benchmark=[
            {"item_id": n % 5 or None, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
