"""Batch-encode whole documents with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import codecs
import json
import os
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfspark.llm.arrays import Texts, lengths_to_offsets, expand_ranges
from shelfspark.llm.frames import broadcast_by_value

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text encoded per batch, and the maximum bytes of text in a task's token cache.
ENCODE_BATCH_BYTES = 2 * 2**20
_MEMO_BYTES = 16 * 2**20

# Leading bytes of characters that cannot be whitespace. All non-ASCII whitespace
# starts with C2, E1, E2 or E3.
_STARTS_NON_WHITESPACE = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
_ASCII_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])
_PUNCTUATION = ".,;:!?#$%&*\n"
_IS_PUNCTUATION = np.array([chr(b) in _PUNCTUATION for b in range(256)])
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100.
_PLACEHOLDER_CHARACTERS = map(chr, count(0x100))
BYTE_CHARACTERS = "".join(
    chr(b) if b > 0x20 and chr(b).isprintable() else next(_PLACEHOLDER_CHARACTERS)
    for b in range(256)
)


class Tokens(NamedTuple):
    """Flattened token ``ids`` for a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray


class Vocabulary(NamedTuple):
    """A tokenizer's JSON and, if it supports per-word encoding, each token's length in bytes."""

    definition: str
    token_bytes: np.ndarray | None

    @classmethod
    def of(cls, definition: str) -> Vocabulary:
        """Build a vocabulary from a tokenizer's JSON definition."""
        return cls(definition, _token_bytes(json.loads(definition)))


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Vocabulary]:
    """Load and broadcast a tokenizer file, by default ``DEFAULT_TOKENIZER`` in TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_by_value(spark, Vocabulary.of(file.read_text(encoding="utf-8")))


def _token_bytes(settings: dict) -> np.ndarray | None:
    """Return token byte lengths for a plain byte-level BPE (no token spans words), else None."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    if (
        settings["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            char in token["content"]
            for token in added_tokens
            for char in " " + _PUNCTUATION
        )
        or any(token["content"].isalpha() for token in added_tokens)
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE always starts a new token at the space before a word, at punctuation after a
    word and at the start of a paragraph, so a text's tokens are the concatenated tokens of its
    words. Each distinct word is therefore encoded once per task and cached, which is several times
    faster. Other tokenizers encode each text whole.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = vocabulary.token_bytes
        self._forget()

    def encode(self, texts: Texts) -> Tokens:
        """Return the tokens of each text."""
        if self._token_bytes is None:
            return self.encode_with_spans(texts)[0]
        boundaries = _word_boundaries(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        counts = np.diff(self._memo.offsets)[cache_indices]
        ids = self._memo.ids[expand_ranges(self._memo.offsets[cache_indices], counts)]
        return Tokens(
            ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
        )

    def encode_with_spans(self, texts: Texts) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Return the tokens with their start and end character offsets within each text.

        If a character's bytes are split across tokens, each of their spans includes that character.
        """
        if self._token_bytes is None:
            strings = texts.to_arrow().cast(pa.large_string()).to_pylist()
            encodings = [
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in strings
            ]
            ids = np.array(
                [token_id for enc in encodings for token_id in enc.ids], np.uint32
            )
            spans = np.array(
                [span for enc in encodings for span in enc.offsets], np.int64
            )
            tokens = Tokens(
                ids, lengths_to_offsets(np.array([len(enc) for enc in encodings]))
            )
            return tokens, *spans.reshape(-1, 2).T
        tokens = self.encode(texts)
        char_offsets = lengths_to_offsets(texts.data & 0xC0 != 0x80)
        bounds = lengths_to_offsets(self._token_bytes[tokens.ids])
        text_starts = np.repeat(
            char_offsets[texts.offsets[:-1]], np.diff(tokens.offsets)
        )
        return (
            tokens,
            char_offsets[bounds[:-1] + 1] - 1 - text_starts,
            char_offsets[bounds[1:]] - text_starts,
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any new ones."""
        if self._known.nbytes > _MEMO_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        ids = np.array(self._encode_words(uncached), np.uint32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), Texts.of(uncached).offsets[1:]
        )
        self._known = pa.concat_arrays([self._known, uncached])
        offsets = np.append(self._memo.offsets, ends + len(self._memo.ids))
        self._memo = Tokens(np.append(self._memo.ids, ids), offsets)
        return cache_indices

    def _encode_words(self, words: pa.Array) -> list[int]:
        """Encode words, skipping pre-tokenization (half the cost) for letter-only words."""
        model, ids = self._tokenizer.model, []
        letters_only = pc.match_substring_regex(
            words.cast(pa.large_string()), _LATIN_WORD
        )
        for word, is_alpha in zip(np.array(words), np.array(letters_only)):
            if is_alpha:
                byte_chars, _ = codecs.charmap_decode(word, "strict", BYTE_CHARACTERS)
                ids += [token.id for token in model.tokenize(byte_chars)]
            else:
                ids += self._tokenizer.encode(
                    word.decode(), add_special_tokens=False
                ).ids
        return ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._memo = Tokens(np.empty(0, np.uint32), np.zeros(1, np.int64))


def _word_boundaries(texts: Texts) -> np.ndarray:
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_NON_WHITESPACE[data[spaces + 1]]
    punctuation = np.flatnonzero(_IS_PUNCTUATION[data[2:]]) + 2
    # In UTF-8 the Latin-1 letters begin with C3; so do × and ÷, which end in 97 and B7.
    is_accented = (data[punctuation - 2] == 0xC3) & (
        data[punctuation - 1] | 0x20 != 0xB7
    )
    is_boundary[punctuation] = _ASCII_LETTER[data[punctuation - 1]] | is_accented
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_boundary[
        newlines[
            (data[newlines - 1] == ord("."))
            & _STARTS_NON_WHITESPACE[data[newlines + 1]]
        ]
        + 1
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
