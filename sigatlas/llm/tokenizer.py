"""A byte-level BPE tokenizer loaded from a tiktoken ranks file."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import tiktoken

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that this tokenizer family applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows on very long whitespace runs, so they are split out first. This
# matches exactly the part of such a run that `SPLIT_PATTERN` would treat as one pre-token.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(rf"({_WHITESPACE}{{256,}})(?={_WHITESPACE}|\Z)")
_SAFE_LENGTH = 100_000


@dataclass
class Tokenizer:
    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        self.encoding = self._splitting_by(SPLIT_PATTERN)
        self._gap_encoding: tiktoken.Encoding | None = None

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load `path`, or `DEFAULT_RANKS` in `$TOKENIZER_DIR`. Executors do not need the file."""
        ranks_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        lines = map(bytes.split, ranks_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        return self.encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Encode the full text as token IDs and append `end_id`."""
        first, *rest = (
            _LONG_WHITESPACE_RUN.split(text) if len(text) > _SAFE_LENGTH else [text]
        )
        tokens = self.encoding.encode_ordinary(first)
        for whitespace, segment in zip(rest[::2], rest[1::2]):
            self._gap_encoding = self._gap_encoding or self._splitting_by(r"\s+")
            tokens += self._gap_encoding.encode_ordinary(whitespace)
            tokens += self.encoding.encode_ordinary(segment)
        tokens.append(self.end_id)
        return tokens

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
