"""Token ids of whole texts by a byte-level vocabulary file of the tokenizers library.

The tiktoken library gives the same ids several times faster, so it does the work.  It gives up on
stretches of about a million blanks; such a text goes to the tokenizers library.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from quillspark.llm.bpe import byte_letters

# How these vocabularies part a text before they merge bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """``plain`` says that control strings in texts are ordinary text, not tokens of their own."""

    def __init__(self, path: str, plain: bool = False):
        self.path, self.plain = path, plain
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        controls = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {letter: k for k, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, token)): k for token, k in spec["model"]["vocab"].items() if token not in controls}
        self.size = max([*ranks.values(), *controls.values()]) + 1
        #: The bytes of each id.
        self.spelling = [b""] * self.size
        for token, k in [*ranks.items(), *((name.encode(), k) for name, k in controls.items())]:
            self.spelling[k] = token
        self.fast = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={} if plain else controls)

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_file(self.path)
        library.no_truncation()
        library.no_padding()
        library.encode_special_tokens = self.plain
        return library

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin."""
        ids = [np.zeros(0, np.uint32), *map(self._ids, texts)]
        return np.concatenate(ids), np.cumsum([len(own) for own in ids], dtype=np.int64)

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder for a file that every worker has (one for each worker)."""
    return Encoder(path)
