"""Token ids of whole texts."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the tokenizer parts a text before it looks up tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def token_ranks(ranks_file: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary, listed in base64, with their ids."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenIds:
    """A byte-level tokenizer. Unless ``special``, the names of special tokens in a text are plain text.

    ``ranks_file`` lists the vocabulary. The file of the same name that ends in
    .json holds it once more for a slower library, which reads what the fast one
    cannot: very long runs of white space.
    """

    def __init__(self, ranks_file: str, special: bool = True):
        ranks = token_ranks(ranks_file)
        self.tokenizer = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.slow_file, self.slow = os.path.splitext(ranks_file)[0] + ".json", None
        self.special = {SPECIAL} if special else set()

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.tokenizer.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())
        except ValueError:
            if self.slow is None:
                self.slow = Tokenizer.from_file(self.slow_file)
                self.slow.encode_special_tokens = not self.special
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def of_text(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit bytes."""
        return self.ids(text).astype("<u4", copy=False).tobytes()
