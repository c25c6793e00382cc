"""Byte-pair token ids of texts, from a file of ranked byte sequences."""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
import tokenizers

#: How a text is cut before pairs are merged; the vocabulary was made with this rule.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """``name`` in the folder that the environment variable ``TOKENIZER_DIR`` gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """A rank file (lines of a base64 token and its id) and the tokens added to it.

    A JSON file of the same name beside the rank file describes the same
    vocabulary and lists added tokens such as ``<|endoftext|>``.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.described = os.path.splitext(path)[0] + ".json"
        added = {}
        if os.path.exists(self.described):
            with open(self.described, encoding="utf-8") as file:
                added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.ranked = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added
        )

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each id; none for ids that are not used."""
        found = [b""] * self.ranked.n_vocab
        for token in self.ranked.token_byte_values():
            found[self.ranked.encode_single_token(token)] = token
        return found

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        """The same vocabulary in a slower library, which takes white space of any length."""
        return tokenizers.Tokenizer.from_file(self.described)

    def ids(self, text: str, added: bool = True) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; added tokens are plain text unless ``added``."""
        try:
            return self.ranked.encode_to_numpy(text, allowed_special="all" if added else set(), disallowed_special=())
        except ValueError:  # a run of about a million white-space characters
            self.patient.encode_special_tokens = not added
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer of a rank file, once per Python process."""
    return Tokenizer(path)
