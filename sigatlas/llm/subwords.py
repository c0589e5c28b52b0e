"""Subword tokenizers that encode each distinct word instead of each full text.

Texts are split into *words* before every space that follows a non-whitespace character, unless the
space ends the text. No supported tokenizer merges tokens or uses context across these boundaries,
so tokenizing word by word gives exactly the same tokens as tokenizing the full text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

from sigatlas.llm.arrays import build_binary_array, bytes_and_offsets, build_list_array
from sigatlas.llm.tokenizer import SPLIT_PATTERN

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"
# Whitespace in at least one tokenizer. U+180E was whitespace in earlier Unicode versions.
_WHITESPACE_CHARS = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e", SPACE_MARKER]
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Latin letters and symbols, which are classified the same way in every Unicode version.
_LATIN = re.compile("[\0-\u024f]*")
_WORDS_PER_CALL = 4096


def split_words(texts: pa.Array, leading_space: bool = False) -> pa.ListArray:
    """Split each UTF-8 text losslessly into words. Empty texts produce empty lists."""
    texts = texts.cast(pa.binary())
    if leading_space:
        prefixes = pc.if_else(pc.equal(texts, b""), b"", b" ")
        texts = pc.binary_join_element_wise(prefixes, texts, b"")
    data, offsets = bytes_and_offsets(texts)
    spaces = np.flatnonzero(data == ord(" "))
    prev_bytes, follows_whitespace = np.zeros(len(spaces), np.int32), np.zeros(len(spaces), bool)
    for width in (1, 2, 3):
        prev_bytes |= data.take(spaces - width, mode="clip").astype(np.int32) << 8 * (width - 1)
        whitespace_codes = [int.from_bytes(char, "big") for char in map(str.encode, _WHITESPACE_CHARS) if len(char) == width]
        follows_whitespace |= np.isin(prev_bytes, whitespace_codes)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~follows_whitespace]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_list_array(build_binary_array(data, boundaries), np.diff(np.searchsorted(boundaries, offsets)))


def chunk_words(words: pa.Array) -> Iterator[pa.Array]:
    """Split words into one or more chunks small enough to materialize as Python objects."""
    return (words[start : start + _WORDS_PER_CALL] for start in range(0, len(words) or 1, _WORDS_PER_CALL))


def decode_words(words: pa.Array) -> list[str]:
    """Decode words as UTF-8, replacing invalid bytes with U+FFFD."""
    raw = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [word.decode(errors="replace") for word in raw]


class SubwordTokenizer(Protocol):
    """Interface for a loaded subword tokenizer."""

    # Whether the tokenizer prepends a space. If so, add that space before splitting into words.
    adds_space: bool

    def pre_tokens(self, word: str) -> list[str]:
        """Split a word into pre-tokens, the substrings that are tokenized independently."""

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token IDs for each word or pre-token."""

    def token_bytes(self) -> pa.BinaryArray:
        """Return the bytes of each token, indexed by token ID."""


class _ByteLevelTokenizer:
    """Wrapper for a byte-level tokenizer from the `tokenizers` library."""

    adds_space = False

    def __init__(self, content: bytes, specials_as_text: bool):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        token_strings = [token.content for token in added_tokens if not (specials_as_text and token.special)]
        pattern = "|".join(map(re.escape, sorted(token_strings, key=len, reverse=True)))
        self._added = re.compile(f"({pattern or '(?!)'})")
        self._split_latin = regex.compile(SPLIT_PATTERN).findall

    @staticmethod
    def splits_at_spaces(content: bytes) -> bool:
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        return (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or spec["model"].get("dropout"))
            and not any(token["rstrip"] or " " in token["content"] for token in spec["added_tokens"])
            and not any(token["lstrip"] or token["single_word"] for token in spec["added_tokens"])
        )

    def pre_tokens(self, word: str) -> list[str]:
        first, *rest = self._added.split(word)
        pre_tokens = self._split(first)
        for added_token, text in zip(rest[::2], rest[1::2]):
            pre_tokens += added_token, *self._split(text)
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        # The library is several times slower, but non-Latin text requires its Unicode tables.
        if _LATIN.fullmatch(text):
            return self._split_latin(text)
        splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in splits]

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return build_list_array(np.array(encoding.ids, np.int32), lengths)

    def token_bytes(self) -> pa.BinaryArray:
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable_bytes, start=0x100))
        added_tokens = self._tokenizer.get_added_tokens_decoder()

        def id_to_bytes(token_id: int) -> bytes:
            if token_id in added_tokens:
                return added_tokens[token_id].content.encode()
            return self._tokenizer.id_to_token(token_id).translate(byte_decoder).encode("latin-1")

        return pa.array(map(id_to_bytes, range(self._tokenizer.get_vocab_size())), pa.binary())


class _SentencePieceTokenizer:
    """Wrapper for a SentencePiece model. Special token strings are always encoded as plain text."""

    adds_space = True

    def __init__(self, content: bytes, specials_as_text: bool):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    @staticmethod
    def splits_at_spaces(content: bytes) -> bool:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        spans_words = any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces)
        return model.normalize("a").startswith(SPACE_MARKER) and not spans_words

    def pre_tokens(self, word: str) -> list[str]:
        return [word]

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        ids = self._model.encode([word[1:] for word in words], num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def token_bytes(self) -> pa.BinaryArray:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(SPACE_MARKER, " ").encode()

        return pa.array(map(id_to_bytes, range(self._model.get_piece_size())), pa.binary())


_TOKENIZERS_BY_EXTENSION = {".json": _ByteLevelTokenizer, ".model": _SentencePieceTokenizer}


@dataclass(frozen=True)
class TokenizerFile:
    """Contents of a `.json` or `.model` tokenizer file, serialized with the tasks that load it."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read a tokenizer file from `directory`, which defaults to `$TOKENIZER_DIR`.

        Reject tokenizers that could encode a word differently in isolation than in context.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        if path.suffix not in _TOKENIZERS_BY_EXTENSION or not _TOKENIZERS_BY_EXTENSION[path.suffix].splits_at_spaces(content):
            raise ValueError(f"{path} is no plain byte-level or SentencePiece tokenizer")
        return cls(path.suffix, content)

    def load(self, specials_as_text: bool = False) -> SubwordTokenizer:
        return _TOKENIZERS_BY_EXTENSION[self.suffix](self.content, specials_as_text)
