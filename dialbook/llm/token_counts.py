"""Count tokens exactly, without producing them, using a data-parallel finite-state transducer.

Texts are split into equal-length chunks that run through the transducer in lockstep. A chunk's entry state is not
known in advance, so each chunk yields a map from entry states to exit states and counts. Map composition is
associative, so a parallel prefix scan gives the cumulative count after every chunk (Ladner and Fischer, 1980).
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from dialbook.llm.byte_bpe import ByteBpe
from dialbook.llm.tasks import with_computed_columns
from dialbook.llm.transducer import START_STATE, CountingTransducer, piece_starts
from dialbook.llm.words import run_sums

CHUNK_BYTES = 64
_SLICE_BYTES = 1 << 20


def with_token_counts(
    documents: DataFrame, bpe: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, the text's UTF-8 size, and ``n_tokens``, which matches the ``tokenizers`` library's count.

    No special tokens are added, and one that appears in the text counts as one token. Null and empty texts get 0
    for both columns. Texts are not truncated, and each row is counted independently.
    """
    broadcast_bpe = documents.sparkSession.sparkContext.broadcast(bpe)

    def count_batch(texts: list[bytes]) -> tuple[list[int], np.ndarray]:
        return list(map(len, texts)), count_tokens(
            texts, broadcast_bpe.value, _get_transducer(broadcast_bpe.value)
        )

    return with_computed_columns(
        documents, text_column, count_batch, "n_bytes long, n_tokens long", _SLICE_BYTES
    )


def count_tokens(
    texts: list[bytes],
    bpe: ByteBpe,
    transducer: CountingTransducer,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Count the tokens in each text. Invalid UTF-8 is treated as the replacement character."""
    segments = [
        bpe.split_at_specials(text.decode(errors="replace").encode())[::2]
        for text in texts
    ]
    segments_per_text = np.array(list(map(len, segments)))
    counts = _count_ordinary_tokens(
        [segment for group in segments for segment in group],
        bpe,
        transducer,
        chunk_bytes,
    )
    return run_sums(counts, segments_per_text).astype(np.int64) + segments_per_text - 1


def scan_maps(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative count after each map, starting from slot 0 of the first, in O(log n) scan steps.

    Row ``i`` maps each slot to a slot of row ``i + 1`` and a count. Each step composes every row with the one
    ``stride`` rows before it, doubling the number of maps that it covers (Hillis and Steele, 1986).
    """
    successors = successors.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(counts):
        entry_slots = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_slots, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], entry_slots, axis=1
        )
        stride *= 2
    return counts[:, 0]


@lru_cache(maxsize=1)
def _get_transducer(bpe: ByteBpe) -> CountingTransducer:
    """Return the transducer, cached per Python worker so that later tasks avoid recompiling it."""
    return CountingTransducer(bpe)


def _count_ordinary_tokens(
    texts: list[bytes], bpe: ByteBpe, transducer: CountingTransducer, chunk_bytes: int
) -> np.ndarray:
    # Pad each text to a chunk boundary. Each padding byte is treated as a separate text, so it counts as one token.
    lengths = np.array(list(map(len, texts)))
    padding = chunk_bytes - lengths % chunk_bytes
    data = b"".join(text + bytes(size) for text, size in zip(texts, padding.tolist()))
    ends = np.cumsum(lengths + padding)
    text_starts = np.repeat(
        np.tile([False, True], len(texts)), np.column_stack([lengths, padding]).ravel()
    )
    text_starts[ends - padding - lengths] = True
    is_continuation = ~piece_starts(data, text_starts, bpe.character_kinds)

    transducer.trim()
    chunks = np.frombuffer(data, np.uint8).reshape(-1, chunk_bytes)
    cumulative_counts = scan_maps(
        *_state_maps(transducer, chunks, is_continuation.reshape(chunks.shape))
    )
    return np.diff(cumulative_counts[ends // chunk_bytes - 1], prepend=0) - padding


def _state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, is_continuation: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build each chunk's transition map for ``scan_maps``, with one slot per possible entry state.

    All chunks are run from the start state, then from each exit state of the previous chunk, until no new states
    appear. The transducer's state depends only on the last few tokens, so a chunk typically needs two slots.
    """
    entries, exits, counts = [], [], []
    frontier = np.arange(len(chunks)) << 32 | START_STATE
    while len(frontier):
        chunk_ids = frontier >> 32
        state, count = transducer.run(
            frontier & 0xFFFFFFFF,
            chunks[chunk_ids].T.copy(),
            is_continuation[chunk_ids].T.copy(),
        )
        next_chunk_ids = (chunk_ids + 1) % len(chunks)
        entries.append(frontier)
        exits.append(
            next_chunk_ids << 32
            | np.where(is_continuation[next_chunk_ids, 0], state, START_STATE)
        )
        counts.append(count)
        frontier = np.setdiff1d(exits[-1], np.concatenate(entries), assume_unique=True)

    visited = np.sort(np.concatenate(entries))

    def find_slots(packed_states: np.ndarray) -> np.ndarray:
        return np.searchsorted(visited, packed_states) - np.searchsorted(
            visited, packed_states >> 32 << 32
        )

    indices = np.concatenate(entries) >> 32, find_slots(np.concatenate(entries))
    successors, token_counts = np.zeros(
        (2, len(chunks), indices[1].max() + 1), np.int64
    )
    successors[indices], token_counts[indices] = find_slots(
        np.concatenate(exits)
    ), np.concatenate(counts)
    return successors, token_counts
