"""Encode a corpus as batches of word ids, using a sharded vocabulary that is too large to broadcast.

Each batch is dictionary-encoded: it stores its distinct words once and refers to them by index. Only the distinct
words are shuffled to the vocabulary shards, so a word's cost is independent of its frequency in the batch. Skewed
shards, whose words appear in most batches, are spread across several replicas for counting and lookups.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id
from xxhash import xxh32_intdigest

from dialbook.llm.backoff import count_of_counts
from dialbook.llm.blocks import (
    BLOCK_SCHEMA,
    to_block_batch,
    delta_decode,
    pack,
    pack_runs,
    runs_by_shard,
    delta_encode,
    unpack,
    unpack_blocks,
    unpack_runs,
)
from dialbook.llm.busy_shards import (
    LOAD_SCHEMA,
    find_skewed_shards,
    group_by_replica,
    count_shard_loads,
)
from dialbook.llm.tasks import (
    Batches,
    map_batches,
    release_memory,
    slice_by_bytes,
    text_bytes,
)
from dialbook.operators.staging import materialize

# Reserved ids for start-of-text padding and out-of-vocabulary words. The empty word marks the end of a text.
BEGIN, UNKNOWN, _FIRST_WORD = range(3)

_BATCH_BYTES = 4 << 20
_TABLE_SCHEMA = "shard long, size long, having array<long>, block binary"


def build_word_batches(
    documents: DataFrame, id_column: str, text_column: str, is_training: Column
) -> DataFrame:
    """Tokenize documents into bounded-size batches. Materialize the result before use to keep batch ids stable.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and each text gets an end-of-text token.
    """
    rows = documents.select(
        col(id_column).alias("id"),
        is_training.eqNullSafe(True),
        text_bytes(text_column),
    )
    schema = (
        f"ids array<{rows.schema['id'].dataType.simpleString()}>, tokens binary, words binary,"
        " n_words long, n_trained long, n_trained_texts long"
    )

    def tokenize(batches: Batches) -> Batches:
        return (
            _build_batch(*batch[chunk].columns)
            for batch in batches
            for chunk in slice_by_bytes(batch.column(2), _BATCH_BYTES)
        )

    batches = map_batches(rows.toDF("id", "training", "text"), tokenize, schema)
    return batches.withColumn("batch", monotonically_increasing_id())


def find_skewed_word_shards(
    batches: DataFrame, n_shards: int, words_per_shard: int
) -> DataFrame:
    """Find the shards that receive too many of the batches' words. See ``find_skewed_shards``."""

    def count_loads(record_batches: Batches) -> Batches:
        for rows in record_batches:
            yield from (
                count_shard_loads(
                    _assign_shards(_deserialize_words(word_bytes), n_shards)
                )
                for word_bytes, _ in unpack_blocks(rows["words"])
            )

    return find_skewed_shards(
        map_batches(batches.select("words"), count_loads, LOAD_SCHEMA), words_per_shard
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``size`` distinct training words. ``table`` has one row per shard, most frequent words first."""

    table: DataFrame
    shards: int
    size: int
    tokens: int
    texts: int

    @classmethod
    def count_and_number(
        cls, batches: DataFrame, words_per_shard: int
    ) -> tuple["Vocabulary", DataFrame]:
        """Build a vocabulary from the training texts and return it with the batches encoded as by ``number``."""
        totals = batches.agg(
            F.sum("n_words"), F.sum("n_trained"), F.sum("n_trained_texts")
        ).first()
        n_words, n_tokens, n_texts = (total or 0 for total in totals)
        n_shards = max(1, ceil(n_words / words_per_shard))
        skewed_shards = find_skewed_word_shards(batches, n_shards, words_per_shard)
        subtotals = group_by_replica(
            _partition_words(batches, n_shards), skewed_shards
        ).applyInArrow(_partial_word_counts, "shard long, block binary")
        table = materialize(
            subtotals.groupBy("shard").applyInArrow(_merge_word_counts, _TABLE_SCHEMA)
        )
        vocabulary = cls(
            table, n_shards, table.agg(F.sum("size")).first()[0] or 0, n_tokens, n_texts
        )
        return vocabulary, vocabulary._numbered(batches, skewed_shards)

    def number(self, batches: DataFrame, words_per_shard: int) -> DataFrame:
        """Replace each word in the batches with its id and training count, and materialize the result."""
        return self._numbered(
            batches, find_skewed_word_shards(batches, self.shards, words_per_shard)
        )

    def _numbered(self, batches: DataFrame, skewed_shards: DataFrame) -> DataFrame:
        n_shards = self.shards
        cogrouped = group_by_replica(
            _partition_words(batches, n_shards), skewed_shards
        ).cogroup(group_by_replica(self.table, skewed_shards, to_all=True))
        lookups = cogrouped.applyInArrow(
            lambda words, shard_table: _look_up(words, shard_table, n_shards),
            BLOCK_SCHEMA,
        )
        lookups_by_batch = lookups.groupBy("batch").agg(
            collect_list("block").alias("numbers")
        )
        return materialize(
            batches.select("batch", "ids", "tokens").join(
                lookups_by_batch.hint("merge"), "batch"
            )
        )


@dataclass(frozen=True)
class NumberedBatch:
    """An encoded batch. ``tokens`` indexes ``numbers`` (word ids) and ``counts``; other arrays are per document."""

    batch: int
    ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def each(cls, record_batches: Batches) -> Iterator["NumberedBatch"]:
        for rows in record_batches:
            release_memory()
            for batch_id, ids, packed_tokens, lookup_blocks in zip(*rows.columns):
                is_training, lengths, tokens = unpack(packed_tokens.as_py())
                ids_and_counts = np.zeros((2, tokens.max() + 1), np.int64)
                (deltas, word_ids, counts), sizes = unpack_runs(lookup_blocks.values, 3)
                ids_and_counts[:, delta_decode(deltas, sizes[0])] = word_ids, counts
                yield cls(
                    batch_id.as_py(),
                    ids.values,
                    is_training == 1,
                    lengths,
                    tokens,
                    *ids_and_counts,
                )

    def owners(self) -> np.ndarray:
        """Return the document index of each token."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def shifted(self, values: np.ndarray, padding: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``padding`` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.lengths.cumsum() - self.lengths] = padding
        return lagged


def _build_batch(
    ids: pa.Array, is_training: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    split_texts = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    is_word = pc.not_equal(split_texts.flatten(), "")
    lengths = np.bincount(
        pc.list_parent_indices(split_texts).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    encoded = (
        split_texts.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
    )
    words = [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
    tokens = np.insert(encoded.indices.to_numpy(), lengths.cumsum(), len(words) - 1)
    training_mask = is_training.to_numpy(zero_copy_only=False)
    counts = np.bincount(
        tokens[np.repeat(training_mask, lengths + 1)], minlength=len(words)
    )
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "tokens": [pack([training_mask, lengths + 1, tokens])],
            "words": [pack([_serialize_words(words), counts])],
            "n_words": [len(words)],
            "n_trained": [counts.sum()],
            "n_trained_texts": [training_mask.sum()],
        }
    )


def _partition_words(batches: DataFrame, n_shards: int) -> DataFrame:
    """Partition each batch's words by vocabulary shard, with their training counts and delta-encoded indices."""

    def partition_batch(
        batch_id: int, word_bytes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        words = np.array(_deserialize_words(word_bytes), object)
        order, shard_ids, sizes = runs_by_shard(_assign_shards(words, n_shards))
        word_bytes = _serialize_words(words[order])
        byte_counts = np.diff(
            np.flatnonzero(word_bytes == ord(" "))[sizes.cumsum() - 1], prepend=-1
        )
        blocks = pack_runs(
            [word_bytes, counts[order], delta_encode(order, sizes)],
            [byte_counts, sizes, sizes],
        )
        return to_block_batch(batch_id, shard_ids, blocks)

    def partition_batches(record_batches: Batches) -> Batches:
        for rows in record_batches:
            for batch_id, columns in zip(
                rows["batch"].to_pylist(), unpack_blocks(rows["words"])
            ):
                yield partition_batch(batch_id, *columns)

    return map_batches(
        batches.select("batch", "words"), partition_batches, BLOCK_SCHEMA
    )


def _assign_shards(words: Iterable[bytes], n_shards: int) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, words), np.int64) % n_shards


def _partial_word_counts(spellings: pa.Table) -> pa.Table:
    words, counts, *_ = _unpack_word_blocks(spellings)
    return pa.table(
        {"shard": spellings["shard"][:1], "block": [_pack_by_frequency(words, counts)]}
    )


def _merge_word_counts(subtotals: pa.Table) -> pa.Table:
    """Merge a shard's partial counts into one row, one replica at a time so memory scales with distinct words."""
    block = reduce(_merged, (subtotal.as_py() for subtotal in subtotals["block"]))
    counts = unpack(block)[1]
    histogram = count_of_counts(counts)
    return pa.table(
        {
            "shard": subtotals["shard"][:1],
            "size": [len(counts)],
            "having": [histogram],
            "block": [block],
        }
    )


def _merged(*blocks: bytes) -> bytes:
    word_bytes, counts = map(np.concatenate, zip(*map(unpack, blocks)))
    return _pack_by_frequency(
        pa.array(_deserialize_words(word_bytes), pa.binary()), counts
    )


def _pack_by_frequency(words: pa.Array | pa.ChunkedArray, counts: np.ndarray) -> bytes:
    """Pack the distinct training words and their total counts into a block, most frequent first."""
    grouped = pa.table({"word": words, "n": counts}).group_by("word", use_threads=False)
    ranked = grouped.aggregate([("n", "sum")]).filter(pc.field("n_sum") > 0)
    ranked = ranked.sort_by([("n_sum", "descending"), ("word", "ascending")])
    return pack(
        [_serialize_words(ranked["word"].to_numpy()), ranked["n_sum"].to_numpy()]
    )


def _look_up(spellings: pa.Table, shard_table: pa.Table, n_shards: int) -> pa.Table:
    """Look up word ids and counts. Ids derive from rank within the shard, so frequent words get small ids."""
    word_bytes, counts = next(
        unpack_blocks(shard_table["block"]), np.empty((2, 0), np.int64)
    )
    words, _, deltas, sizes = _unpack_word_blocks(spellings)
    ranks = (
        pc.index_in(words, pa.array(_deserialize_words(word_bytes), pa.binary()))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    batch_ids = spellings["batch"].to_numpy()
    shard_ids = spellings["shard"].to_numpy()
    word_ids = np.where(
        ranks < 0, UNKNOWN, _FIRST_WORD + ranks * n_shards + np.repeat(shard_ids, sizes)
    )
    return pa.table(
        to_block_batch(
            batch_ids,
            shard_ids,
            pack_runs([deltas, word_ids, np.append(counts, 0)[ranks]], sizes),
        )
    )


def _unpack_word_blocks(
    spellings: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, counts and index deltas of all blocks, and the number of words in each block."""
    release_memory()
    blocks = spellings["block"].combine_chunks()
    words = []
    numeric_chunks = [np.empty((3, 0), np.int64)]
    for chunk in slice_by_bytes(blocks):
        (word_bytes, counts, deltas), sizes = unpack_runs(blocks[chunk], 3)
        words.append(pa.array(_deserialize_words(word_bytes), pa.binary()))
        numeric_chunks.append((counts, deltas, sizes[1]))
    return pa.chunked_array(words, pa.binary()), *map(
        np.concatenate, zip(*numeric_chunks)
    )


def _serialize_words(words: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b" ".join([*words, b""]), np.uint8)


def _deserialize_words(word_bytes: np.ndarray) -> list[bytes]:
    return word_bytes.astype(np.uint8).tobytes().split(b" ")[:-1]
