"""Document scoring with a distributed Katz backoff n-gram model that scales with the corpus.

N-grams are sharded by the last context word, which all orders above unigrams share, so a token's whole backoff
chain is in one shard (following Brants et al., 2007). A frequent word is split across several shards by the word
that follows it, and only the sums of these split contexts are exchanged between shards. For scoring, document
batches query the shards with their n-grams and receive one partial sum per document. A shard skewed by a very
common phrase is replicated for both counting and scoring. No part of the model is broadcast.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    transform,
)

from dialbook.files import Location
from dialbook.llm import backoff
from dialbook.llm.backoff import (
    MAX_DISCOUNTED_COUNT,
    CONTEXT_SUM_COLUMNS,
    OrderCounts,
    ShardModel,
    SmoothingParams,
)
from dialbook.llm.blocks import (
    BLOCK_SCHEMA,
    to_block_batch,
    delta_decode,
    pack,
    pack_runs,
    runs_by_shard,
    run_length_encode,
    delta_encode,
    unpack_blocks,
    unpack_runs,
)
from dialbook.llm.busy_shards import (
    LOAD_SCHEMA,
    find_skewed_shards,
    group_by_replica,
    count_shard_loads,
)
from dialbook.llm.tasks import Batches, map_batches, release_memory, slice_by_bytes
from dialbook.llm.vocabulary import (
    BEGIN,
    UNKNOWN,
    NumberedBatch,
    Vocabulary,
    build_word_batches,
)
from dialbook.llm.words import HASH_MULTIPLIER, run_sums
from dialbook.operators.staging import materialize, materialized

# Partial sums are quantized to integer multiples of this, so their total does not depend on shuffle order.
_SCORE_UNIT = 2.0**-28

# Shards are built and queried in this many waves, so only part of each shuffle is on disk at a time.
_NUM_WAVES = 2

_TABLE_SCHEMA = "shard long, order int, block binary"

_SPARK_CONF_OVERRIDES = {
    # Every step materializes its result, so Spark can delete the step's shuffle files when it ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A row can be a multi-megabyte block. Buffering hundreds of rows would hold a task's entire input in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    # Blocks are already compressed.
    "spark.sql.parquet.compression.codec": "uncompressed",
}


@dataclass(frozen=True)
class KatzSettings:
    """Katz model settings. By default every n-gram keeps its Good-Turing count, including singletons.

    Setting ``fewest_long`` above 1 prunes the model: n-grams of order 3 or higher with a count below it back off.
    ``tokens_per_shard`` controls task size and has no effect on the scores.
    """

    order: int = 3
    fewest_long: int = 1
    tokens_per_shard: int = 600_000

    def __post_init__(self):
        if self.order < 2:
            raise ValueError("a backoff model has an order of at least 2")


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. ``tables`` has one row per shard and n-gram order."""

    settings: KatzSettings
    vocabulary: Vocabulary
    smoothing: SmoothingParams
    tables: DataFrame

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score held-out documents, returning the same columns as ``fit_and_score``."""
        with _override_spark_conf(documents.sparkSession):
            with materialized(
                build_word_batches(documents, id_column, text_column, lit(False))
            ) as batches:
                corpus = self.vocabulary.number(batches, self.settings.tokens_per_shard)
            skewed_shards = _find_skewed_ngram_shards(
                corpus, self.settings, self.vocabulary
            )
            return _score_corpus(corpus, self, skewed_shards).withColumnRenamed(
                "id", id_column
            )

    def save(self, path: str) -> None:
        """Write the model to a new directory. Metadata is written last, so an interrupted save cannot be loaded."""
        model_dir = Location(self.tables.sparkSession, path)
        vocabulary = self.vocabulary
        vocabulary.table.write.parquet((model_dir / "vocabulary").path)
        self.tables.write.partitionBy("order").parquet((model_dir / "ngrams").path)
        sizes = [
            vocabulary.shards,
            vocabulary.size,
            vocabulary.tokens,
            vocabulary.texts,
        ]
        (model_dir / "model.json").create_text(
            json.dumps([asdict(self.settings), sizes, asdict(self.smoothing)])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        model_dir = Location(spark, path)
        settings, sizes, smoothing = json.loads((model_dir / "model.json").read_text())
        vocabulary = Vocabulary(
            spark.read.parquet((model_dir / "vocabulary").path), *sizes
        )
        tables = spark.read.schema(_TABLE_SCHEMA).parquet((model_dir / "ngrams").path)
        return cls(
            KatzSettings(**settings), vocabulary, SmoothingParams(**smoothing), tables
        )


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: KatzSettings = KatzSettings(),
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the documents where ``is_training`` is true, and return it with scores for all documents.

    Each output row has the id, ``held_out``, ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in
    training), ``score`` (log10 probability) and ``base_score`` (the same under a unigram model with add-0.1
    smoothing). Null and empty texts consist of only the end token, long texts are never truncated, and rows with
    null or duplicate ids are each counted and scored. With no training texts, every word is out of vocabulary and
    all scores are 0. All other input columns are dropped.
    """
    with _override_spark_conf(documents.sparkSession):
        with materialized(
            build_word_batches(documents, id_column, text_column, is_training)
        ) as batches:
            vocabulary, corpus = Vocabulary.count_and_number(
                batches, settings.tokens_per_shard
            )
        router = _Router.of(settings, vocabulary)
        skewed_shards = _find_skewed_ngram_shards(corpus, settings, vocabulary)
        with _count_ngrams(corpus, router, skewed_shards) as counts_df:
            smoothing = _estimate_discounts(counts_df, vocabulary, settings)
            model = KatzModel(
                settings,
                vocabulary,
                smoothing,
                _build_model_tables(counts_df, smoothing, router),
            )
        return model, _score_corpus(corpus, model, skewed_shards).withColumnRenamed(
            "id", id_column
        )


@dataclass(frozen=True)
class _Router:
    """Builds the n-gram ending at each token of a batch and routes it to a shard."""

    order: int
    shards: int
    tokens_per_piece: int
    training_texts: int

    @classmethod
    def of(cls, settings: KatzSettings, vocabulary: Vocabulary) -> "_Router":
        num_shards = max(1, ceil(vocabulary.tokens / settings.tokens_per_shard))
        return cls(
            settings.order,
            num_shards,
            ceil(settings.tokens_per_shard / 4),
            vocabulary.texts,
        )

    def grams(self, batch: NumberedBatch) -> np.ndarray:
        word_ids = [batch.numbers[batch.tokens]]
        while len(word_ids) < self.order:
            word_ids.insert(0, batch.shifted(word_ids[0], BEGIN))
        return np.array(word_ids)

    def pieces(self, batch: NumberedBatch) -> np.ndarray:
        """Return the number of shards that each token's preceding word is split across."""
        return (
            1
            + batch.shifted(batch.counts[batch.tokens], self.training_texts)
            // self.tokens_per_piece
        )

    def shard_of(
        self, word: np.ndarray, salt_word: np.ndarray, num_splits: np.ndarray
    ) -> np.ndarray:
        """Return each word's shard. Its splits occupy consecutive shards, and the adjacent ``salt_word`` picks one."""
        word_hash, salt_hash = (
            (ids.view(np.uint64) * HASH_MULTIPLIER >> 32).view(np.int64)
            for ids in (word, salt_word)
        )
        shard = (word_hash * self.shards >> 32) + (salt_hash * num_splits >> 32)
        return shard - shard // self.shards * self.shards

    def routes(
        self, ngrams: np.ndarray, num_splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and id of each query for ``ngrams``. The id is ``2 * token index``, plus 1 if secondary.

        A token after an unknown word uses only its unigram, so it needs no query. The backoff weight of a long
        context that ends in a split word is not stored in every split. Such a token queries its own split for the
        lift excluding the weights, and sends a secondary query for the weights to the split selected by the
        context's previous word.
        """
        primary = np.flatnonzero(ngrams[-2] != UNKNOWN)
        secondary = np.flatnonzero(self.asks_twice(num_splits))
        secondary_shards = self.shard_of(
            ngrams[-2][secondary], ngrams[-3:][0][secondary], num_splits[secondary]
        )
        return np.append(
            self.shard_of(*ngrams[-2:], num_splits)[primary], secondary_shards
        ), np.append(2 * primary, 2 * secondary + 1)

    def asks_twice(self, num_splits: np.ndarray) -> np.ndarray:
        return (num_splits > 1) & (self.order > 2)

    def waves(self) -> list[range]:
        size = ceil(self.shards / _NUM_WAVES)
        return [range(start, start + size) for start in range(0, self.shards, size)]


def _find_skewed_ngram_shards(
    corpus: DataFrame, settings: KatzSettings, vocabulary: Vocabulary
) -> DataFrame:
    """Return the shards that receive too many of the corpus's n-grams, according to ``find_skewed_shards``."""
    router = _Router.of(settings, vocabulary)

    def count_batch_loads(batch: NumberedBatch) -> pa.RecordBatch:
        return count_shard_loads(
            router.routes(router.grams(batch), router.pieces(batch))[0]
        )

    loads_df = map_batches(
        corpus,
        lambda rows: map(count_batch_loads, NumberedBatch.each(rows)),
        LOAD_SCHEMA,
    )
    return find_skewed_shards(loads_df, settings.tokens_per_shard)


@contextmanager
def _count_ngrams(
    corpus: DataFrame, router: _Router, busy: DataFrame
) -> Iterator[DataFrame]:
    """Yield each shard's block of highest-order n-grams for ``counts_by_order`` and its count of counts per order."""

    def count_batch_ngrams(batch: NumberedBatch) -> pa.RecordBatch:
        train_indices = np.flatnonzero(np.repeat(batch.training, batch.lengths))
        ngrams = router.grams(batch)
        word_counts = batch.counts[batch.tokens]
        num_splits = router.pieces(batch)
        ngram_ids, indices = backoff.distinct(ngrams.take(train_indices, axis=1))
        sort_order = _argsort_by_suffix(ngrams.take(train_indices[indices], axis=1))
        counts = np.bincount(ngram_ids)[sort_order]
        indices = train_indices[indices[sort_order]]
        sort_order, shards, sizes = runs_by_shard(
            router.shard_of(*ngrams[-2:], num_splits)[indices]
        )
        positions = indices[sort_order]
        columns = [
            *ngrams.take(positions, axis=1),
            counts[sort_order],
            word_counts[positions],
            num_splits[positions],
        ]
        return to_block_batch(batch.batch, shards, pack_runs(columns, sizes))

    def aggregate_counts(batches: Batches) -> Batches:
        """Merge counts incrementally, so memory scales with a shard's distinct n-grams rather than occurrences."""
        buffer = []
        for rows in batches:
            shard_fields = {
                name: rows[name][:1].to_pylist() for name in ("shard", "copies")
            }
            for chunk in slice_by_bytes(rows["block"]):
                buffer.append(unpack_runs(rows["block"][chunk], router.order + 3)[0])
                merged_size, *pending_sizes = (len(columns[0]) for columns in buffer)
                if sum(pending_sizes) > max(merged_size, 4 * router.tokens_per_piece):
                    buffer = [_merge_ngram_counts(buffer)]
        columns = _merge_ngram_counts(buffer)
        ngrams = np.array(columns[:-3])
        counts = columns[-3]
        lower_order_counts = (
            np.bincount(backoff.distinct(ngrams[-n:])[0], counts)
            for n in range(2, router.order)
        )
        count_of_counts = [
            backoff.count_of_counts(order_counts)
            for order_counts in (*lower_order_counts, counts)
        ]
        yield pa.record_batch(
            {
                **shard_fields,
                "having": [np.concatenate(count_of_counts)],
                "block": [pack(columns)],
            }
        )

    schema = "shard long, copies long, having array<long>, block binary"
    blocks_df = map_batches(
        corpus,
        lambda rows: map(count_batch_ngrams, NumberedBatch.each(rows)),
        BLOCK_SCHEMA,
    )
    with (
        materialized(
            group_by_replica(blocks_df, busy).applyInArrow(aggregate_counts, schema)
        ) as replicas_df,
        materialized(
            replicas_df.where("copies > 1")
            .groupBy("shard")
            .applyInArrow(aggregate_counts, schema)
        ) as merged_df,
    ):
        yield replicas_df.where("copies = 1").union(merged_df).drop("copies")


def _merge_ngram_counts(blocks: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Merge the columns of several n-gram blocks into one block, summing the counts of duplicate n-grams."""
    *word_ids, counts, word_counts, num_splits = map(np.concatenate, zip(*blocks))
    ngram_ids, indices = backoff.distinct(np.array(word_ids))
    ngrams = np.array([column[indices] for column in word_ids])
    sort_order = _argsort_by_suffix(ngrams)
    counts, indices = (
        np.bincount(ngram_ids, counts).astype(np.int64)[sort_order],
        indices[sort_order],
    )
    return [
        *ngrams.take(sort_order, axis=1),
        counts,
        word_counts[indices],
        num_splits[indices],
    ]


def _estimate_discounts(
    counts_df: DataFrame, vocabulary: Vocabulary, settings: KatzSettings
) -> SmoothingParams:
    count_of_counts = np.zeros((settings.order, MAX_DISCOUNTED_COUNT + 2))
    for df, bins in (
        (vocabulary.table, count_of_counts[0]),
        (counts_df, count_of_counts[1:].reshape(-1)),
    ):
        for index, total in (
            df.select(posexplode("having")).groupBy("pos").sum("col").collect()
        ):
            bins[index] = total
    discounts = [
        backoff.good_turing_discounts(histogram) for histogram in count_of_counts
    ]
    reserved_mass = float(count_of_counts[0, :-1] @ discounts[0])
    total = vocabulary.tokens + (not reserved_mass)
    return SmoothingParams(
        discounts,
        settings.fewest_long,
        total,
        (reserved_mass or 1) / total / (vocabulary.size + 1),
    )


def _build_model_tables(
    counts_df: DataFrame, smoothing: SmoothingParams, router: _Router
) -> DataFrame:
    """Materialize the model tables. Sums of split contexts are aggregated and sent to the shards that need them."""

    def extract_partial_sums(shard: int, order_counts: OrderCounts) -> pa.RecordBatch:
        is_split = order_counts.sums["pieces"].to_numpy() > 1
        sums = order_counts.sums[is_split]
        contexts = order_counts.contexts.compress(is_split, axis=1)
        # A single-word context's backoff weight is stored in all its splits; a longer context's in only one.
        num_splits = sums["pieces"].to_numpy()
        ones = np.ones(len(sums), np.int64)
        salt_buckets, num_owners = (
            (ones, num_splits) if len(contexts) == 1 else (num_splits, ones)
        )
        routing = {
            "shard": ones * shard,
            "order": ones * len(order_counts.grams),
            "suffix": sums["suffix"].to_numpy(),
            "home": router.shard_of(contexts[-1], contexts[-2:][0], salt_buckets),
            "homes": num_owners,
        }
        masked_routing = {
            name: pa.array(values, mask=~sums["needed"].to_numpy())
            for name, values in routing.items()
        }
        return pa.record_batch(
            {
                "key": sums.index,
                **{name: sums[name] for name in CONTEXT_SUM_COLUMNS},
                **masked_routing,
            }
        )

    def emit_partial_sums(batches: Batches) -> Batches:
        for rows in batches:
            for shard, columns in zip(
                rows["shard"].to_pylist(), unpack_blocks(rows["block"])
            ):
                yield from (
                    extract_partial_sums(shard, counts)
                    for counts in backoff.counts_by_order(columns, smoothing)
                )

    def build_shard_tables(
        key: tuple, shard_counts: pa.Table, split_sums: pa.Table
    ) -> pa.Table:
        release_memory()
        columns = next(
            unpack_blocks(shard_counts["block"]),
            np.empty((router.order + 3, 0), np.int64),
        )
        blocks = list(
            map(
                pack,
                backoff.build_model_tables(
                    columns, smoothing, split_sums.to_pandas().set_index("key")
                ),
            )
        )
        orders = np.arange(1, router.order + 1, dtype=np.int32)
        return pa.table(
            {"shard": pa.repeat(key[0], router.order), "order": orders, "block": blocks}
        )

    schema = "key long, total double, spared double, shorter double, shard long, order long, suffix long, home long"
    aggregated_df = (
        map_batches(counts_df, emit_partial_sums, f"{schema}, homes long")
        .groupBy("key")
        .agg(
            *(F.sum(name).alias(name) for name in CONTEXT_SUM_COLUMNS),
            *(F.max(name).alias(name) for name in ("order", "suffix", "home", "homes")),
            collect_list("shard").alias("needing"),
        )
    )
    owner_shards = transform(
        sequence("home", col("home") + col("homes") - 1), lambda x: x % router.shards
    )
    target_shard = explode(array_union("needing", owner_shards))
    with materialized(aggregated_df) as sums_df:
        routed_df = sums_df.select(
            "key", "order", "suffix", *CONTEXT_SUM_COLUMNS, target_shard.alias("shard")
        )
        parts = []
        for wave in router.waves():
            grouped_counts, grouped_sums = (
                _filter_to_wave(df, wave).groupBy("shard")
                for df in (counts_df, routed_df)
            )
            parts.append(
                materialize(
                    grouped_counts.cogroup(grouped_sums).applyInArrow(
                        build_shard_tables, _TABLE_SCHEMA
                    )
                )
            )
    return reduce(DataFrame.union, parts)


def _score_corpus(corpus: DataFrame, model: KatzModel, busy: DataFrame) -> DataFrame:
    smoothing = model.smoothing
    base_total = model.vocabulary.tokens + 0.1 * (model.vocabulary.size + 1)

    def score_unigrams(batch: NumberedBatch) -> pa.RecordBatch:
        def sum_per_document(word_values: np.ndarray) -> np.ndarray:
            return run_sums(word_values[batch.tokens], batch.lengths)

        columns = {
            "batch": np.full(len(batch.ids), batch.batch),
            "place": np.arange(len(batch.ids)),
            "id": batch.ids,
            "held_out": ~batch.training,
            "n_tokens": batch.lengths,
            "n_known": sum_per_document(batch.counts.clip(max=1)).astype(np.int64),
            "base_score": sum_per_document(np.log10((batch.counts + 0.1) / base_total)),
            "score": sum_per_document(
                np.log10(smoothing.unigram_probability(batch.counts))
            ),
        }
        return pa.record_batch(columns)

    schema = (
        f"batch long, place long, id {corpus.schema['ids'].dataType.elementType.simpleString()}, held_out boolean,"
        " n_tokens long, n_known long, base_score double, score double"
    )
    unigram_scores_df = map_batches(
        corpus, lambda rows: map(score_unigrams, NumberedBatch.each(rows)), schema
    )
    joined_df = unigram_scores_df.join(
        _lifts(corpus, model, busy), ["batch", "place"], "left"
    )
    return joined_df.withColumn("score", col("score") + coalesce("lift", lit(0))).drop(
        "batch", "place", "lift"
    )


def _lifts(corpus: DataFrame, model: KatzModel, busy: DataFrame) -> DataFrame:
    """Return the higher-order adjustment to each document's unigram score, keyed by ``batch`` and ``place``."""
    router = _Router.of(model.settings, model.vocabulary)
    parts = [
        materialize(_query_shards(corpus, model, wave, busy)) for wave in router.waves()
    ]
    return (
        reduce(DataFrame.union, parts)
        .groupBy("batch", "place")
        .agg(F.sum("lift").alias("lift"))
    )


def _query_shards(
    corpus: DataFrame, model: KatzModel, wave: range, busy: DataFrame
) -> DataFrame:
    """Return the contribution to ``_lifts`` from the shards in one ``wave``."""
    router = _Router.of(model.settings, model.vocabulary)
    smoothing = model.smoothing

    def build_queries(batch: NumberedBatch) -> pa.RecordBatch:
        ngrams = router.grams(batch)
        num_splits = router.pieces(batch)
        shards, query_ids = router.routes(ngrams, num_splits)
        sorted_keys = np.sort(
            (shards << 32 | query_ids)[(wave.start <= shards) & (shards < wave.stop)]
        )
        token_indices = (sorted_keys & 0xFFFFFFFF) >> 1
        is_primary = 1 - (sorted_keys & 1)
        doc_indices = batch.owners()[token_indices]
        ngrams = ngrams.take(token_indices, axis=1)
        exclude_weights = router.asks_twice(num_splits)[token_indices] & is_primary
        # The BEGIN padding token never follows a word, so its lift is the sum of the backoff weights.
        ngrams[-1] = np.where(is_primary, ngrams[-1], BEGIN)
        shards, sizes = run_length_encode(sorted_keys >> 32)
        return to_block_batch(
            batch.batch,
            shards,
            pack_runs(
                [delta_encode(doc_indices, sizes), exclude_weights, *ngrams], sizes
            ),
        )

    def compute_partial_sums(shard_model: ShardModel, blocks: pa.Array) -> pa.Array:
        (doc_deltas, exclude_weights, *word_ids), sizes = unpack_runs(
            blocks, router.order + 2
        )
        ngrams = np.array(word_ids)
        exclude_weights = np.flatnonzero(exclude_weights)
        lifts = shard_model.lifts(ngrams)
        lifts[exclude_weights] -= shard_model.weights(
            ngrams[:-1].take(exclude_weights, axis=1)
        )
        block_starts = sizes[0].cumsum() - sizes[0]
        is_doc_start = doc_deltas > 0
        is_doc_start[block_starts] = True
        doc_starts = np.flatnonzero(is_doc_start)
        sums = np.rint(np.add.reduceat(lifts, doc_starts) / _SCORE_UNIT)
        docs_per_block = np.add.reduceat(is_doc_start, block_starts, dtype=np.int64)
        return pack_runs(
            [doc_deltas[doc_starts], sums < 0, np.abs(sums)], docs_per_block
        )

    def run_queries(queries: pa.Table, tables: pa.Table) -> pa.Table:
        query_rows = queries.select(["batch", "shard", "block"])
        if not len(tables) or not len(queries):
            return query_rows.slice(0, 0)
        release_memory()
        shard_model = ShardModel(
            list(unpack_blocks(tables.sort_by("order")["block"])), smoothing
        )
        blocks = queries["block"].combine_chunks()
        sums = pa.concat_arrays(
            [
                compute_partial_sums(shard_model, blocks[chunk])
                for chunk in slice_by_bytes(blocks)
            ]
        )
        return query_rows.set_column(2, "block", sums)

    def aggregate_lifts(responses: pa.Table) -> pa.Table:
        (doc_deltas, is_negative, magnitude), sizes = unpack_runs(
            responses["block"].combine_chunks(), 3
        )
        lifts = (
            np.bincount(
                delta_decode(doc_deltas, sizes[0]),
                np.where(is_negative, -magnitude, magnitude),
            )
            * _SCORE_UNIT
        )
        batch = pa.repeat(responses["batch"][0], len(lifts))
        return pa.table({"batch": batch, "place": np.arange(len(lifts)), "lift": lifts})

    queries_df = map_batches(
        corpus, lambda rows: map(build_queries, NumberedBatch.each(rows)), BLOCK_SCHEMA
    )
    tables_df = _filter_to_wave(model.tables, wave)
    responses_df = (
        group_by_replica(queries_df, busy)
        .cogroup(group_by_replica(tables_df, busy, to_all=True))
        .applyInArrow(run_queries, BLOCK_SCHEMA)
    )
    return responses_df.groupBy("batch").applyInArrow(
        aggregate_lifts, "batch long, place long, lift double"
    )


def _filter_to_wave(df: DataFrame, wave: range) -> DataFrame:
    return df.where(col("shard").between(wave[0], wave[-1]))


def _argsort_by_suffix(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams by their last two words, which improves compression."""
    return np.argsort(ngrams[-2] << 32 ^ ngrams[-1])


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_SPARK_CONF_OVERRIDES``, restoring the original session config on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in _SPARK_CONF_OVERRIDES}
    try:
        for name, value in _SPARK_CONF_OVERRIDES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
