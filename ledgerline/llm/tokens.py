"""Tokenizers read from public vocabulary files."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import tiktoken

# The split pattern that belongs to the rank files: words, numbers and marks with a leading blank.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file, loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


# Longer runs of blanks than the split pattern can step back over.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def count_tokens(tokenizer: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text.

    The split pattern takes a run of blanks as one piece, but for its last
    blank where a word follows.  Very long runs are cut off there beforehand,
    which leaves the tokens as they are.
    """
    total = at = 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(tokenizer.encode_ordinary(text[at : run.start()]))
        total += len(tokenizer._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(tokenizer.encode_ordinary(text[at:]))
