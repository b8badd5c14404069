import json
import re
import struct
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from dialbook.llm.byte_bpe import ByteBpe
from dialbook.llm.chunks import ChunkCodec, split_into_chunks
from dialbook.llm.encoding import decode_documents, encode_documents
from dialbook.llm.queries import encoding_digests, read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text("cc", 2000, 0)
    texts = [
        passage.encode(),
        f"{generate_text('aa', 37, 1)}{passage} more".encode(),
        b"",
        "漢".encode() * 2000,
    ]
    chunked = split_into_chunks(texts, 128)
    assert [b"".join(chunks) for chunks in chunked] == texts
    assert all(
        0 < len(chunk.decode().encode()) <= 512
        for chunks in chunked
        for chunk in chunks
    )
    assert len(set(chunked[0]) - set(chunked[1])) <= 3 < 50 < len(chunked[0])


def test_join_reuses_encoded_chunks(bpe, tokenizer, monkeypatch):
    codec = ChunkCodec(bpe)
    text = generate_text("aa", 3000, 2)
    encode_calls = []
    (chunks,), encode = split_into_chunks([text.encode()], 512), codec.encode
    ids_by_chunk = {chunk: encode(chunk) for chunk in chunks}
    assert sum(ids_by_chunk.values(), []) != tokenizer.encode(text).ids
    monkeypatch.setattr(
        codec, "encode", lambda window: encode_calls.append(window) or encode(window)
    )
    assert codec.join(chunks, ids_by_chunk) == tokenizer.encode(text).ids
    assert sum(map(len, encode_calls)) < 0.15 * len(text)


def test_token_ids_match_reference_tokenizer_on_edge_cases(
    spark, as_if_large, bpe, tokenizer, hard_texts
):
    rows = make_edge_case_rows() + [
        (doc_id, text, None) for doc_id, text in enumerate(hard_texts)
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    encoded_df = encode_documents(
        documents_df, bpe, mean_chunk_bytes=64, with_decoded=True
    )
    expected = Counter(
        (doc_id, pack_ids(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text, _ in rows
    )
    assert collect_rows(encoded_df.drop("shared_bytes")) == expected


def test_shared_bytes_counts_only_text_duplicated_across_documents(spark, bpe):
    passage = generate_text("aa", 4000, 3)
    rows = [
        (1, passage, None),
        (2, generate_text("bb", 500, 4) + passage, None),
        (3, generate_text("cc", 500, 5), None),
    ]
    shared_bytes = {
        row.doc_id: row.shared_bytes
        for row in encode_documents(create_documents_df(spark, rows), bpe).collect()
    }
    assert 0.85 * len(passage) < shared_bytes[1] == shared_bytes[2] <= len(passage)
    assert shared_bytes[3] == 0


def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, as_if_large, bpe, tokenizer
):
    text = generate_text("aa", 300, 6)
    encoded_df = encode_documents(
        create_documents_df(spark, [(None, text, None)] * 400), bpe
    )
    row_counts = collect_rows(
        encoded_df.select("token_ids", "shared_bytes", spark_partition_id())
    )
    assert {row[:2] for row in row_counts} == {
        (pack_ids(tokenizer.encode(text).ids), len(text))
    }
    assert row_counts.total() == 400 and max(row_counts.values()) < 150


def test_texts_are_shuffled_once(spark, small, as_if_large, bpe):
    encoded_df = encode_documents(read_table(spark, small, "documents"), bpe)
    encoded_df.collect()
    assert re.search(
        r"ReusedExchange \[[^]]*packed",
        encoded_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_decodes_arbitrary_token_id_sequences(spark, bpe, tokenizer):
    sequences = [
        [],
        [50256, 15496],
        [187, 188, 8582],
        [15496, 99_999],
        tokenizer.encode("😀").ids[:1],
    ]
    encoded_df = create_df(
        spark, [(None,), *((pack_ids(ids),) for ids in sequences)], "token_ids binary"
    )
    expected = [
        "",
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences),
    ]
    assert [
        row.decoded for row in decode_documents(encoded_df, bpe).collect()
    ] == expected


def test_sample_digests(spark, small, tokenizer):
    expected = Counter()
    for row in read_table(spark, small, "documents").collect():
        ids = tokenizer.encode(row.text).ids
        expected[
            row.doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        ] += 1
    assert collect_rows(encoding_digests(spark, small).drop("shared_bytes")) == expected


def test_handles_empty_input(spark, bpe):
    assert encode_documents(create_documents_df(spark, []), bpe).collect() == []


def test_rejects_unsupported_tokenizer(tokenizer_file, tmp_path):
    unsupported_file = tmp_path / "tokenizer.json"
    unsupported_file.write_text(
        json.dumps(
            json.loads(tokenizer_file.read_bytes()) | {"normalizer": {"type": "NFC"}}
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe.load(unsupported_file)
