"""Vectorized word tokenization and hashing, used to build the classifiers' hashed features."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

# First letters of the Unicode general categories that count as word characters.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"
VISIBLE = "LMNPS"

# An odd multiplier (2^64 divided by the golden ratio), and the two SplitMix64 finaliser constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. ``codes`` holds lower-cased code points, with 0 for non-word characters."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], categories: str) -> "Words":
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        )
        codes = _case_fold_table(categories).take(code_points)
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = boundaries[::2].copy()
        text_ends = np.cumsum([len(text) + 1 for text in decoded])
        return cls(
            codes,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word."""
        powers, inverses = (
            np.full(len(self.codes), base).cumprod()
            for base in (HASH_MULTIPLIER, _MULTIPLIER_INVERSE)
        )
        return mix64(
            np.add.reduceat(powers * self.codes, self.starts) * inverses[self.starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_CONSTANTS[0]
    values = (values ^ (values >> 27)) * _MIX_CONSTANTS[1]
    return values ^ (values >> 31)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of the given ``sizes`` along the last axis. Empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)))
    non_empty = sizes > 0
    sums[..., non_empty] = np.add.reduceat(
        values, (sizes.cumsum() - sizes)[non_empty], axis=-1
    )
    return sums


@cache
def _case_fold_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
            for char in characters
        ),
        np.uint32,
    )
