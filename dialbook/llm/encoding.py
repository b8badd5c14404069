"""BPE encoding and decoding of a corpus, where text shared between documents is encoded only once.

Documents are split into content-defined chunks, and only chunk digests are compared across the corpus. Each shared
chunk is assigned to one owner document, which encodes it for all the others. Each document then encodes its unique
chunks and re-encodes the chunk boundaries. Token ids are stored in the format that training data loaders read:
little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from dialbook.llm.byte_bpe import ByteBpe
from dialbook.llm.chunks import ChunkCodec, split_into_chunks
from dialbook.llm.tasks import (
    Batches,
    map_batches,
    slice_by_bytes,
    text_bytes,
    with_computed_columns,
)
from dialbook.operators.joins import join_salted
from dialbook.operators.skew import find_skewed_keys
from dialbook.operators.staging import materialize

ID_TYPE = np.dtype("<u4")
_ENCODED_CHUNKS_SCHEMA = "chunks array<struct<digest: long, ids: binary>>"


def encode_documents(
    documents: DataFrame,
    bpe: ByteBpe,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    mean_chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's id, ``token_ids`` matching those of the ``tokenizers`` library, and ``shared_bytes``.

    ``shared_bytes`` counts the bytes in chunks that also occur in other documents. ``with_decoded`` decodes the ids
    into a ``decoded`` column in the same pass. No tokens are added, and a special token's string is encoded as that
    token. Null and empty texts have no token ids, texts are never truncated, and rows with null or duplicate ids
    each get their own result. No other input column is read or returned.
    """
    bpe_broadcast = documents.sparkSession.sparkContext.broadcast(bpe)

    def apply_step(
        df: DataFrame, input_columns: list[str], func: Callable, output_schema: str
    ) -> DataFrame:
        return _replace_columns(
            df,
            input_columns,
            lambda *args: func(
                _EncodingWorker(bpe_broadcast.value, mean_chunk_bytes), *args
            ),
            output_schema,
        )

    # The join key only routes encoded chunks to a row, which matches them by content, so collisions are harmless.
    texts = documents.select(col(id_column).alias("id"), text_bytes(text).alias("text"))
    keyed = texts.withColumn("key", xxhash64("id", "text"))
    digests = materialize(
        apply_step(
            keyed.drop("id"), ["text"], _EncodingWorker.digests, "digests array<long>"
        )
    )
    digests_by_key = materialize(
        digests.groupBy("key").agg(
            collect_set("digests").alias("digests"), count("*").alias("rows")
        )
    )
    chunk_refs = digests_by_key.select(
        _as_non_nullable("key"), "rows", explode(flatten("digests")).alias("digest")
    )
    ref_counts = chunk_refs.groupBy("digest").agg(
        F.sum("rows").alias("holders"), F.min("key").alias("key")
    )
    assignments = (
        ref_counts.where("holders > 1")
        .groupBy(_as_non_nullable("key"))
        .agg(collect_list("digest").alias("duty"))
    )

    # Texts are shuffled once, in compressed form: both joins below reuse the same exchange.
    compressed = apply_step(keyed, ["text"], _EncodingWorker.compress, "packed binary")
    if find_skewed_keys(digests, ["key"]):
        # Copies of a heavily duplicated row differ only by position, which is stable only once materialized.
        compressed = materialize(compressed)
    owners = compressed.join(assignments, "key").dropDuplicates(["key"])
    encoded = apply_step(
        owners, ["packed", "duty"], _EncodingWorker.encode_duty, _ENCODED_CHUNKS_SCHEMA
    )
    shared_ids = join_salted(
        chunk_refs.drop("rows"),
        encoded.select(inline("chunks")),
        ["digest"],
        spread_by="key",
    )
    ids_by_key = shared_ids.groupBy("key").agg(collect_list("ids").alias("supply"))
    joined = join_salted(
        compressed,
        ids_by_key,
        ["key"],
        "left",
        spread_by=monotonically_increasing_id(),
        keys_like=digests,
    )

    output_schema = (
        "token_ids binary, shared_bytes long" + ", decoded string" * with_decoded
    )
    assembled = apply_step(
        joined.drop("key"),
        ["packed", "supply"],
        _EncodingWorker.assemble,
        output_schema,
    )
    return assembled.withColumnRenamed("id", id_column)


def decode_documents(
    encoded: DataFrame, bpe: ByteBpe, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode the token ids into a ``decoded`` text column, keeping special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    bpe_broadcast = encoded.sparkSession.sparkContext.broadcast(bpe)

    def decode_batch(sequences: list[bytes]) -> tuple[list[str]]:
        return ([_decode(_codec(bpe_broadcast.value), ids) for ids in sequences],)

    return with_computed_columns(encoded, token_ids, decode_batch, "decoded string")


def token_count(token_ids: Column) -> Column:
    return (length(token_ids) / ID_TYPE.itemsize).cast("long")


class _EncodingWorker:
    """Executor-side encoding steps. Each step takes one list per input column and yields one per output column."""

    def __init__(self, bpe: ByteBpe, mean_chunk_bytes: int):
        self._bpe = bpe
        self._mean_chunk_bytes = mean_chunk_bytes
        self._pack = zstandard.ZstdCompressor().compress
        self._unpack = zstandard.ZstdDecompressor().decompress

    def digests(self, texts: list[bytes]) -> Iterator[list]:
        yield [
            list(set(map(_digest, chain(*segments))))
            for segments, _ in self._cut(texts)
        ]

    def compress(self, texts: list[bytes]) -> Iterator[list]:
        yield list(map(self._pack, texts))

    def encode_duty(
        self, compressed: list[bytes], assignments: list[list[int]]
    ) -> Iterator[list]:
        codec, encoded = _codec(self._bpe), []
        for (segments, _), assigned in zip(
            self._cut(map(self._unpack, compressed)), assignments
        ):
            chunks = {_digest(chunk): chunk for chunk in chain(*segments)}
            encoded.append(
                [
                    (digest, self._pack(_ids_to_bytes(codec.encode(chunks[digest]))))
                    for digest in chunks.keys() & assigned
                ]
            )
        yield encoded

    def assemble(
        self, compressed: list[bytes], shared_encodings: list[list[bytes] | None]
    ) -> Iterator[list]:
        codec = _codec(self._bpe)
        sequences = []
        shared_bytes = []
        for (segments, specials), encodings in zip(
            self._cut(map(self._unpack, compressed)), shared_encodings
        ):
            cached_ids = {
                codec.spell(ids): ids
                for ids in map(_bytes_to_ids, map(self._unpack, encodings or []))
            }
            ids = codec.join(segments[0], cached_ids)
            for special, chunks in zip(specials, segments[1:]):
                ids += [self._bpe.specials[special], *codec.join(chunks, cached_ids)]
            sequences.append(_ids_to_bytes(ids))
            shared_bytes.append(
                sum(len(chunk) for chunk in chain(*segments) if chunk in cached_ids)
            )
        yield sequences
        yield shared_bytes
        yield [_decode(codec, ids) for ids in sequences]

    def _cut(
        self, texts: Iterable[bytes]
    ) -> Iterator[tuple[list[list[bytes]], list[bytes]]]:
        """Split each text on special tokens, returning the chunks of each segment and the tokens between segments."""
        split_texts = [
            self._bpe.split_at_specials(text.decode(errors="replace").encode())
            for text in texts
        ]
        chunked = iter(
            split_into_chunks(
                [segment for parts in split_texts for segment in parts[::2]],
                self._mean_chunk_bytes,
            )
        )
        return (
            (list(islice(chunked, len(parts[::2]))), parts[1::2])
            for parts in split_texts
        )


@lru_cache(maxsize=1)
def _codec(bpe: ByteBpe) -> ChunkCodec:
    return ChunkCodec(bpe)


def _replace_columns(
    df: DataFrame, input_columns: list[str], func: Callable, output_schema: str
) -> DataFrame:
    """Replace ``input_columns`` with the output of ``func``, run on slices bounded by the first input's byte size."""
    passthrough_schema = df.drop(*input_columns).schema
    added_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(added_schema)

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in map(
                batch.__getitem__, slice_by_bytes(batch[input_columns[0]])
            ):
                columns = {name: batch_slice[name] for name in passthrough_schema.names}
                for field, values in zip(
                    arrow_schema,
                    func(*(batch_slice[name].to_pylist() for name in input_columns)),
                ):
                    columns[field.name] = pa.array(values, field.type)
                yield pa.record_batch(columns)

    return map_batches(
        df, transform_batches, StructType([*passthrough_schema, *added_schema])
    )


def _as_non_nullable(name: str) -> Column:
    """Mark the column as non-nullable, so that joining on it adds no null filter to the other side."""
    return coalesce(name, lit(0)).alias(name)


def _digest(chunk: bytes) -> int:
    return xxh3_64_intdigest(chunk) >> 1


def _decode(codec: ChunkCodec, ids: bytes) -> str:
    return codec.spell(_bytes_to_ids(ids)).decode(errors="replace")


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.fromiter(ids, ID_TYPE, len(ids)).tobytes()


def _bytes_to_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()
