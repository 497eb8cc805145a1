"""Byte-level BPE token ids from a rank file, the same in every task."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary was trained to split text before merging bytes: English
# contractions, letters, digits or signs with one leading space, white space.
# Possessive repeats change nothing but the speed.
SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
END_OF_TEXT = "<|endoftext|>"


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """Load a vocabulary once per process; its end-of-text mark has the next free id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        rank_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(text: str, rank_file: str) -> np.ndarray:
    """Ids of a text as unsigned 32-bit integers; END_OF_TEXT in a text is one token."""
    return encoding(rank_file).encode_to_numpy(text, allowed_special="all", disallowed_special=())
