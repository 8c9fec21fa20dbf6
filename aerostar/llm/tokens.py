"""Byte-level BPE tokenizers inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def rank_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary's rank file (about a megabyte); tasks get it with their function.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Rank of each token's bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoder(content: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once in each Python worker."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(content), special_tokens={})
