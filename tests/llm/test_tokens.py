"""Texts encoded piece by piece against the tokenizer's own encoding of the whole text."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetscope.llm import queries, tokens
from tests.llm.data import rows

NAMES = ["a <|endoftext|> b", "x<|endoftext|>y <|startoftext|>", "<|ENDOFTEXT|> <|endoftext|>.", "<|endoftext|", "<| endoftext |>", "<|endoftext|><|endoftext|>\n<|startoftext|>!"]


@pytest.mark.parametrize("limit", [3, 60_000])
def test_pieces_give_the_ids_of_the_whole_text(limit):
    plain = Tokenizer.from_file(queries.tokenizer_path())
    own = tokens.WordEncoder(queries.tokenizer_path(), limit)
    for text in [*NAMES, "Don't stop, Ünïted e\u0301te\u0301 12,5\tfoo\u00a0bar \u0301x", *(r[1] for r in rows())]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
    assert len(own) <= limit and len(own.older) <= limit


def test_a_word_is_encoded_once_however_it_is_written():
    own = tokens.WordEncoder(queries.tokenizer_path())
    own.encode('Été été, ÉTÉ. "Word word" WORD-word; “été” word12')
    assert {p for p in own if "word" in p.lower() or "été" in p.lower()} == {"word", "-word", '"word', "été", "“été”"}


def test_punctuation_and_rare_letters_around_words():
    plain, own = Tokenizer.from_file(queries.tokenizer_path()), tokens.WordEncoder(queries.tokenizer_path())
    draw = random.Random(5)
    parts = [*"aZéÉßÿµª÷×.,;:!?'\"-–’“”…€ \n\t\x85\xa012<|>sStTdDlLrReEvVmM*$@[`~{_^/(\xad´½", "\u0301", "\u0331", "İ", "Σ", "\u212a", "中", "<|endoftext|>", "<|ENDoftext|>"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
