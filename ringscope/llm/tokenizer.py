"""Byte-level BPE vocabularies read from rank files."""

from __future__ import annotations

import base64
import os
from functools import cache

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file's content, read where the job is planned and shipped to
    the tasks. Default: `RANK_FILE` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@cache
def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank; one line per token: base64 bytes, a space, the rank."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@cache
def encoding(content: bytes, pattern: str = SPLIT_PATTERN):
    """A tiktoken encoding without special tokens, one per process."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=parse_ranks(content), special_tokens={})
