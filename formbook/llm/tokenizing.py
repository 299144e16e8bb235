"""Encode texts on the executors using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from formbook.llm.words import split_bytes, concat_texts

_MAX_CACHE_BYTES = 48 * 2**20
_PIECES_PER_CALL = 4096
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION = range(4)
_ASCII_CLASSES = {
    _SPACE: " \t\n\r",
    _ALPHANUMERIC: string.ascii_letters + string.digits,
    _PUNCTUATION: string.punctuation,
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            byte_class
            for byte_class, chars in _ASCII_CLASSES.items()
            if chr(byte) in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)


class Encoding:
    """A tokenizer, loaded from a JSON file on the driver, and its end-of-text token id.

    No other special token is added. Task closures may capture this object; the tokenizer definition
    is broadcast once.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path, end_id: int):
        definition = Path(tokenizer_file).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.end_id = end_id
        self.id_type = np.uint16 if max_id < 2**16 else np.uint32
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the count per text."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"], self.id_type)
        ids, counts = state["encoder"].encode(texts)
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


class _CachingEncoder:
    """Encoder that produces the same ids as the tokenizer but caches them per distinct word.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation after it, so
    texts can be split into pieces at those boundaries. For any other tokenizer, and for texts that
    contain an added token, the whole text is treated as a single piece.
    """

    def __init__(self, definition: str, id_type: type):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_texts(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split[:-1] = _find_safe_split_points(data) & np.repeat(
                self._is_plain(texts), np.diff(text_offsets)
            )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        ids = self._look_up(split_bytes(data, split_offsets))
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), np.diff(id_offsets)

    def _is_plain(self, texts: pa.Array) -> np.ndarray:
        has_no_added_tokens = np.ones(len(texts), bool)
        for token in self._added_tokens:
            has_no_added_tokens &= ~np.asarray(
                pc.match_substring(texts, token).fill_null(False)
            )
        return has_no_added_tokens

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.dictionary_encode()
        # Probing the batch's small hash table with the cached pieces is cheaper than the reverse.
        batch_indices = pc.index_in(self._pieces, pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        cache_misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._remember(cache_misses)
        ids = self._ids.take(cache_indices[pieces.indices.to_numpy()])
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids

    def _remember(self, pieces: pa.Array) -> None:
        chunk_starts = range(0, len(pieces), _PIECES_PER_CALL)
        encoded_chunks = (
            self._ask(pieces.slice(start, _PIECES_PER_CALL)) for start in chunk_starts
        )
        id_arrays = [pa.array(ids, self._ids.type) for ids in encoded_chunks]
        self._ids = pa.concat_arrays([self._ids, *id_arrays])
        self._pieces = pa.concat_arrays([self._pieces, pieces])

    def _ask(self, pieces: pa.Array) -> Iterator[list[int]]:
        """Yield each piece's token ids. Latin words need no splitting, so they go directly to the model."""
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        word_mask = [self._may_cut and _LATIN_WORD.fullmatch(text) for text in texts]
        # The byte-level alphabet maps a line feed to Ċ.
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        [(mapped_text, _)] = byte_level.pre_tokenize_str(
            "\n".join(compress(texts, word_mask)) + "\n"
        )
        words = iter(mapped_text.split("Ċ"))
        tokenize = self._tokenizer.model.tokenize
        for text, is_word in zip(texts, word_mask, strict=True):
            if is_word:
                yield [token.id for token in tokenize(next(words))]
            else:
                yield self._tokenizer.encode(text, add_special_tokens=False).ids


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask that is true at ASCII whitespace after a non-whitespace character, at punctuation
    after a Latin letter or a digit, and at a letter or digit after a single line feed.
    """
    byte_classes = np.frombuffer((b" " + data).translate(_CLASS_OF_BYTE), np.uint8)
    prev_class = byte_classes[:-1]
    curr_class = byte_classes[1:]
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes). All
    # characters that start with C3 are letters, except for the symbols × and ÷.
    after_space = (prev_class == _SPACE) | (lag2 == 0xC2) | ((lag3 & 0xFC) == 0xE0)
    after_word = (prev_class == _ALPHANUMERIC) | (
        (lag2 == 0xC3) & ((lag1 & 0xDF) != 0x97)
    )
    is_split = ((curr_class == _SPACE) & ~after_space) | (
        (curr_class == _PUNCTUATION) & after_word
    )
    is_split[1:] |= (
        is_split[:-1] & ((lag1 == ord("\n")) & (curr_class == _ALPHANUMERIC))[1:]
    )
    return is_split
