"""Parsed byte-level BPE tokenizer file, shared by the encoder and the token counter."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Character classes used by the byte-level pre-tokenizer, and the contraction suffixes that it splits off.
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class ByteBpe:
    """BPE model. ``tokens`` maps ids to bytes: the 256 bytes, the results of ``merges`` in order, then ``specials``."""

    tokens: list[bytes]
    merges: np.ndarray
    specials: dict[bytes, int]
    character_kinds: np.ndarray
    digest: str

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_bytes()
        config = json.loads(content)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _char_to_byte_map()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        token_strings = [*sorted(char_to_byte, key=vocab.get), *map("".join, pairs)]
        if [*map(vocab.get, token_strings), *specials.values()] != list(
            range(len(token_strings) + len(specials))
        ):
            raise ValueError(
                "token ids must number the bytes, then the merges, then the added tokens"
            )
        tokens = [bytes(map(char_to_byte.get, token)) for token in token_strings]
        merges = np.array(
            [(vocab[left], vocab[right]) for left, right in pairs], np.int32
        ).reshape(-1, 2)
        return cls(
            [*tokens, *specials],
            merges,
            specials,
            _character_kinds(),
            sha256(content).hexdigest(),
        )

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ByteBpe) and self.digest == other.digest

    def split_at_specials(self, text: bytes) -> list[bytes]:
        """Split on special tokens, returning ordinary segments at even indices and special tokens at odd indices."""
        return self._special_pattern.split(text) if self.specials else [text]

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile(
            b"(%s)"
            % b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 maps to itself; other bytes use U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


@cache
def _character_kinds() -> np.ndarray:
    """Classify every code point, using the tokenizer library itself because Unicode versions differ."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for start in range(0, len(kinds), 1 << 16):
        plane = "".join(
            chr(codepoint)
            for codepoint in range(start, start + (1 << 16))
            if codepoint not in _SURROGATES
        )
        for kind, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            kinds[
                list(
                    map(
                        ord,
                        normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                            plane
                        ),
                    )
                )
            ] = kind
    return kinds
