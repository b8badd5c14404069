"""Content-defined chunking, and exact BPE encoding of a text from the encodings of its chunks."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import tiktoken

from dialbook.llm.byte_bpe import CONTRACTIONS, LETTER, NUMBER, SPACE, ByteBpe
from dialbook.llm.words import mix64

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Whether the pre-tokenizer splits at an offset depends on fewer than this many bytes on either side.
_CONTEXT = 8


def split_into_chunks(texts: list[bytes], mean_bytes: int) -> list[list[bytes]]:
    """Split each UTF-8 text where a rolling hash of the last 16 bytes is low (the gear hash of Xia et al., 2016).

    A passage is therefore split the same way regardless of its offset. Splits fall on character boundaries, and
    chunk sizes range from a quarter to about four times ``mean_bytes``, except that the last chunk may be shorter.
    """
    if not 64 <= mean_bytes <= 16_384:
        raise ValueError("the mean chunk size must be from 64 to 16,384 bytes")
    min_bytes = mean_bytes // 4
    max_bytes = mean_bytes * 4
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = _GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    candidates = np.flatnonzero(hashes[:-1] < (1 << 16) // (mean_bytes - min_bytes)) + 1
    candidates = candidates[data[candidates] & 0xC0 != 0x80]

    starts = np.cumsum([0, *map(len, texts)])
    chunked = []
    for text, start, (first, last) in zip(
        texts, starts, pairwise(np.searchsorted(candidates, starts))
    ):
        boundaries = [0]
        for offset in [*(candidates[first:last] - start).tolist(), len(text)]:
            while offset - boundaries[-1] > max_bytes:
                boundaries.append(_character_start(text, boundaries[-1] + max_bytes))
            if (
                offset - boundaries[-1] >= min_bytes
                or offset == len(text) > boundaries[-1]
            ):
                boundaries.append(offset)
        chunked.append([text[begin:end] for begin, end in pairwise(boundaries)])
    return chunked


class ChunkCodec:
    """Encodes chunks, merges their encodings into that of the full text, and decodes token ids."""

    def __init__(self, bpe: ByteBpe):
        ranks = {
            token: rank
            for rank, token in enumerate(bpe.tokens[: 256 + len(bpe.merges)])
        }
        specials = {
            token.decode(): token_id for token, token_id in bpe.specials.items()
        }
        pattern = _split_pattern(bpe.character_kinds)
        self._merger = tiktoken.Encoding(
            "chunks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=specials
        )
        self._sizes = list(map(len, bpe.tokens))

    def encode(self, chunk: bytes) -> list[int]:
        """Return the token ids of a short text that contains no special tokens."""
        return self._merger.encode_ordinary(chunk.decode())

    def spell(self, ids: list[int]) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        try:
            return self._merger.decode_bytes(ids)
        except KeyError:
            return self._merger.decode_bytes(
                [token_id for token_id in ids if token_id < len(self._sizes)]
            )

    def join(
        self, chunks: list[bytes], cached_ids: Mapping[bytes, list[int]]
    ) -> list[int]:
        """Return the token ids of the concatenated chunks, encoding only the chunks missing from ``cached_ids``."""
        text, ids, boundary = b"".join(chunks), [], 0
        for chunk in chunks:
            next_ids = cached_ids.get(chunk) or self.encode(chunk)
            if ids:
                self._append_repaired(ids, next_ids, text, boundary)
            else:
                ids += next_ids
            boundary += len(chunk)
        return ids

    def _append_repaired(
        self, ids: list[int], next_ids: list[int], text: bytes, boundary: int
    ) -> None:
        """Append the next chunk's token ids to ``ids``, the encoding of the text up to ``boundary``.

        A window around the chunk boundary is re-encoded, and doubled until its outer tokens match the ones they
        replace. The result is exact: a token sequence is correct if every token boundary is, and that depends only on
        the two adjacent tokens and a few bytes of context, which either the window or the adjacent chunk covers.
        """
        radius = 2 * _CONTEXT
        while True:
            num_left, start, left_margin = self._span(
                ids[: -2 * radius : -1], text, boundary, -1, radius
            )
            num_right, end, right_margin = self._span(
                next_ids, text, boundary, 1, radius
            )
            window = self.encode(text[start:end])
            prefix_len = len(ids) - num_left
            left_matches = (
                start == 0
                or window[:left_margin] == ids[prefix_len : prefix_len + left_margin]
            )
            right_matches = (
                num_right == len(next_ids)
                or window[-right_margin:] == next_ids[:num_right][-right_margin:]
            )
            if left_matches and right_matches:
                ids[prefix_len:] = window + next_ids[num_right:]
                return
            radius *= 2

    def _span(
        self, ids: list[int], text: bytes, boundary: int, direction: int, radius: int
    ) -> tuple[int, int, int]:
        """Scan ``radius`` bytes outward from ``boundary``, then on to an offset that splits no token or character.

        Returns the number of tokens scanned, the offset reached, and how many of the outer tokens cover the context.
        """
        sizes, num_tokens, num_bytes = self._sizes, 0, 0
        for token_id in ids:
            if (
                num_bytes >= radius
                and text[boundary + direction * num_bytes] & 0xC0 != 0x80
            ):
                break
            num_tokens += 1
            num_bytes += sizes[token_id]
        margin = margin_bytes = 0
        while margin_bytes < _CONTEXT and margin < num_tokens:
            margin += 1
            margin_bytes += sizes[ids[num_tokens - margin]]
        return num_tokens, boundary + direction * num_bytes, margin


def _character_start(text: bytes, offset: int) -> int:
    while text[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def _split_pattern(character_kinds: np.ndarray) -> str:
    """Build the pre-tokenizer regex with explicit character ranges, so it is independent of the Unicode version."""

    def format_ranges(kind: int) -> str:
        edges = np.flatnonzero(
            np.diff(character_kinds == kind, prepend=False, append=False)
        )
        return "".join(
            rf"\x{{{start:X}}}-\x{{{end - 1:X}}}" for start, end in edges.reshape(-1, 2)
        )

    letter, number, space = map(format_ranges, (LETTER, NUMBER, SPACE))
    words = "|".join(
        [
            *CONTRACTIONS,
            f" ?[{letter}]+",
            f" ?[{number}]+",
            f" ?[^{space}{letter}{number}]+",
        ]
    )
    return f"(?>{words})|[{space}]+(?![^{space}])|[{space}]+"
