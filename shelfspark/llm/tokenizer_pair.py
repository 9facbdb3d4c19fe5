"""Encode the same bytes with a byte-level BPE (A) and a SentencePiece model (B) within a task.

Both tokenizers start a new token at a space that follows a visible character. Texts are split into
*words* at those positions, so all further processing runs once per distinct word.
"""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shelfspark.llm.arrays import Texts, lengths_to_offsets
from shelfspark.llm.tokenizing import (
    BYTE_CHARACTERS,
    DEFAULT_TOKENIZER,
    Encoder,
    Tokens,
    Vocabulary,
)

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"
_MEMO_BYTES = 2 * 2**20

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_END_WHITE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class TokenizerModels(NamedTuple):
    """The model data that executors need to build both tokenizers."""

    a: Vocabulary
    a_spellings: pa.Array
    b: bytes

    @classmethod
    def read(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerModels:
        """Load both models, by default from TOKENIZER_DIR. Treat A's special tokens as text."""
        a_file, b_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
            for path, default in (
                (a_path, DEFAULT_TOKENIZER),
                (b_path, DEFAULT_PIECE_MODEL),
            )
        )
        settings = json.loads(a_file.read_bytes()) | {"added_tokens": []}
        vocabulary = Vocabulary.of(json.dumps(settings))
        if vocabulary.token_bytes is None:
            raise ValueError(f"{a_file} is not a plain byte-level BPE")
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        id_to_bytes = [b""] * len(vocabulary.token_bytes)
        for token, token_id in settings["model"]["vocab"].items():
            id_to_bytes[token_id] = token.translate(char_to_byte).encode(
                "latin-1", "replace"
            )
        return cls(
            vocabulary, pa.array(id_to_bytes, pa.large_binary()), b_file.read_bytes()
        )


class EncodedWords(NamedTuple):
    """Tokenized words, with token ``lengths`` in bytes and whether each word round-trips."""

    tokens: Tokens
    lengths: np.ndarray
    is_exact: np.ndarray


class TokenizerPair:
    """Both tokenizers, each with a size-limited cache of encoded words."""

    def __init__(self, models: TokenizerModels) -> None:
        self._a = Encoder(models.a)
        self._a_spellings = models.a_spellings
        self._b = SentencePieceProcessor(model_proto=models.b)
        id_to_bytes = list(map(self._piece_bytes, range(len(self._b))))
        self._b_spellings = pa.array(id_to_bytes, pa.large_binary())
        self._pieces_span_words = any(
            b" " in piece.lstrip(b" ") for piece in id_to_bytes
        )
        self._memo: dict[bytes, list[int]] = {}
        self._memo_bytes = 0

    def word_boundaries(self, texts: Texts) -> np.ndarray:
        """Return word start offsets and the final end offset. Each text must start with a space."""
        if self._pieces_span_words:
            return texts.offsets
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        prev_bytes = data[spaces - 1]
        is_visible_non_ascii = ~_MAY_END_WHITE_SPACE[data[spaces - 2]]
        is_boundary[spaces] = np.where(
            prev_bytes < 0x80, prev_bytes > ord(" "), is_visible_non_ascii
        )
        # B adds a word's leading space itself, but only if the rest of the word is non-empty.
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, words: pa.Array) -> tuple[EncodedWords, EncodedWords]:
        """Encode an array of distinct words with tokenizers A and B."""
        return (
            _build_encoded_words(
                self._a.encode(Texts.of(words)), self._a_spellings, words
            ),
            _build_encoded_words(self._pieces(words), self._b_spellings, words),
        )

    def _pieces(self, words: pa.Array) -> Tokens:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words = words.to_numpy(zero_copy_only=False)
        if uncached := [word for word in words if word not in self._memo]:
            self._memo.update(
                zip(
                    uncached,
                    self._b.encode([word[1:] for word in uncached], num_threads=1),
                )
            )
            self._memo_bytes += sum(map(len, uncached))
        pieces = [self._memo[word] for word in words]
        ids = np.fromiter(chain.from_iterable(pieces), np.uint32)
        return Tokens(ids, lengths_to_offsets(np.fromiter(map(len, pieces), np.int64)))

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()


def _build_encoded_words(
    tokens: Tokens, id_to_bytes: pa.Array, words: pa.Array
) -> EncodedWords:
    decoded = Texts.of(id_to_bytes.take(tokens.ids))
    decoded_words = Texts(decoded.data, decoded.offsets[tokens.offsets]).to_arrow()
    return EncodedWords(
        tokens, np.diff(decoded.offsets), np.array(pc.equal(decoded_words, words))
    )
