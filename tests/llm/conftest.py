"""Fixtures for this library's BPE tokenizer, the ``tokenizers`` reference implementation and edge-case texts."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dialbook.llm.byte_bpe import DEFAULT_TOKENIZER, ByteBpe


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def bpe(tokenizer_file):
    return ByteBpe.load(tokenizer_file)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def hard_texts(bpe):
    """Generate deliberately garbled synthetic texts: random fragments, long repeats and a broad Unicode sample."""
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "　",
        "\x85",
        "\x1c",
        "\0",
        "'",
        "'s",
        "'re",
        "'ll",
        "'S",
        "r",
        "e",
        "s",
        "the",
        "a",
        "aaaa",
        "ing",
        "1",
        "20",
        "Ⅳ",
        "é",
        "́",
        "漢",
        "😀",
        "!",
        "...",
        "=",
        "-",
        "<|endoftext|>",
        "<|",
    ]
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in bpe.tokens]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x32500, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        *("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(400)),
        *("".join(rng.choices(tokens, k=40)).replace(" ", "", 30) for _ in range(100)),
        *(
            fragment * repeats
            for fragment in fragments
            for repeats in (1, 2, 63, 64, 65, 700)
        ),
        " " * 30_000 + "x",
        "'s".join(unicode_chars),
    ]
