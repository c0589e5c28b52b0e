"""Synthetic texts that exercise token boundaries, and reference tokenizers to compare against."""

import os
import random

import sentencepiece
import tokenizers

from sigatlas.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

FRAGMENTS = [
    *"     \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u3000\x00",
    *"a Z é ß à 7 42 ² . ); - ' 's 'll 'S re the 中文 я 😀 \u0301".split(),
    *"\U00011f04\U000323b0ﬁ",
    *"<|endoftext|> <|endoftext <s> </s> <unk> <0x0A>".split(),
]
LONG_TEXTS = [prose(1, 40_000), "x" * 30_000, "word\n" * 8000, " " * 5000 + "a"]


def scrambled(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 14)))


TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a ",
    "a\u2581 b",
    *map(scrambled, range(3000)),
    *LONG_TEXTS,
]


def reference_byte_tokenizer(specials_as_text=False):
    tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{BYTE_TOKENIZER}"
    )
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer


def reference_sentencepiece_tokenizer():
    path = f"{os.environ['TOKENIZER_DIR']}/{PIECE_TOKENIZER}"
    return sentencepiece.SentencePieceProcessor(model_file=path)
