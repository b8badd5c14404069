"""Near-duplicate detection by the Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of exact duplicates adds only one row to it.
"""

from itertools import islice, repeat
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, row_number, struct
from xxhash import xxh64_intdigest

from dialbook.llm.columns import row_digest, pack_row
from dialbook.llm.hamming_trie import find_hamming_edges
from dialbook.llm.tasks import with_computed_columns
from dialbook.operators.graphs import connected_components
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, materialize_with_count

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_EDGES_PER_TASK = 500_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than ``shingle_words`` is a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    most_bits: int = 2,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints within Hamming distance ``most_bits`` are grouped transitively. Null, empty and blank texts share
    fingerprint 0. Duplicate rows are preserved, and ``component_id`` is null only if all ids in the group are null.
    No other input columns are read or returned.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    fingerprints = materialize(_with_simhash(texts, shingle_words))
    grouped = join_salted(
        fingerprints,
        _group_representatives(fingerprints, most_bits),
        ["bits"],
        spread_by="id",
    )
    return grouped.select(
        col("id").alias(id_column),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    most_bits: int = 2,
) -> DataFrame:
    """Keep only the row with the lowest id, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last, and ties between rows with the same id are broken by a hash of the whole row.
    """
    packed = documents.select(
        pack_row(documents).alias("row"),
        col(id_column).alias("id"),
        col(text_column).alias("text"),
    )
    fingerprints = materialize(_with_simhash(packed, shingle_words))
    representatives = (
        _group_representatives(fingerprints, most_bits)
        .filter(col("bits") == col("leader.bits"))
        .select("leader")
    )
    rank = row_number().over(Window.partitionBy("leader").orderBy("digest"))
    candidates = fingerprints.select(
        "row", _rank_key().alias("leader"), row_digest(col("row")).alias("digest")
    )
    return (
        candidates.withColumn("place", rank)
        .filter("place = 1")
        .join(representatives, "leader", "left_semi")
        .select("row.*")
    )


def _with_simhash(df: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(texts: list[bytes]) -> tuple[list[int]]:
        return ([simhash(text, shingle_words) for text in texts],)

    return with_computed_columns(df, "text", compute_fingerprints, "bits long").drop(
        "text"
    )


def _rank_key() -> Column:
    return struct(col("id").isNull().alias("unnamed"), "id", "bits")


def _group_representatives(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Map each distinct ``bits`` value to its ``leader``, the minimum rank key in its connected component."""
    distinct = materialize(fingerprints.groupBy("bits").agg(F.min("id").alias("id")))
    edges, num_edges = materialize_with_count(
        find_hamming_edges(distinct.select("bits"), most_bits)
    )
    components = connected_components(
        edges.coalesce(max(1, ceil(num_edges / _EDGES_PER_TASK)))
    ).toDF("bits", "component")
    representatives = (
        distinct.join(components, "bits")
        .groupBy("component")
        .agg(F.min(_rank_key()).alias("leader"))
    )
    assignments = join_salted(
        components, representatives, ["component"], spread_by="bits"
    )
    return distinct.join(assignments, "bits", "left").select(
        "bits", coalesce("leader", _rank_key()).alias("leader")
    )
