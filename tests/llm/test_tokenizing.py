from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from ripple.llm import tokenizing


@pytest.mark.parametrize("added", [True, False])
@pytest.mark.parametrize("text", [" " * 1_500_000 + "x", "\n" * 1_500_000, "a \t" + " \n" * 800_000 + "<|endoftext|>", "", "plain <|endoftext|>"])
def test_white_space_of_any_length_has_the_ids_of_the_described_vocabulary(text, added):
    path = tokenizing.vocabulary_path()
    described = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    described.encode_special_tokens = not added
    assert tokenizing.load(path).ids(text, added).tolist() == described.encode(text, add_special_tokens=False).ids
