"""Byte-level BPE from public rank files, for texts of any length and content."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row that the split pattern, which must step back from its end, is never given.
LONG_RUN = 1 << 16
_LONG_RUNS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}")


class ByteBpe(tiktoken.Encoding):
    """A byte-level BPE without special tokens."""

    def __init__(self, name: str, ranks: dict[bytes, int]) -> None:
        super().__init__(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding(f"{name}-unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of a text, also where its white space is too long for the split pattern."""
        parts, done = [], 0
        for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
            # The pattern takes a run as one piece, except that its last character goes with what follows.
            end = run.end() - (run.end() < len(text))
            parts += [self.encode_to_numpy(text[done:run.start()]), self.unsplit.encode_to_numpy(text[run.start():end])]
            done = end
        parts.append(self.encode_to_numpy(text[done:] if done else text))
        return np.concatenate(parts) if done else parts[0]


def byte_bpe(path: str) -> ByteBpe:
    """The byte-level BPE whose ranks are in a ``.tiktoken`` file. No string is special in a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ByteBpe(os.path.basename(path), ranks)
