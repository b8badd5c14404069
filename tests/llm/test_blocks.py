import numpy as np
import pytest

from dialbook.llm.blocks import (
    delta_decode,
    pack_runs,
    runs_by_shard,
    delta_encode,
    unpack_runs,
)


@pytest.mark.parametrize(
    "lengths", [[], [0], [1] * 500, [3000, 2000], [2, 5000, 0, 341, 342, 1, 900]]
)
def test_pack_unpack_round_trips_short_and_long_runs(lengths):
    rng = np.random.default_rng(0)
    sizes = np.array([lengths, lengths, lengths[::-1]], np.int64)
    columns = [
        rng.integers(-(1 << 63), 1 << 63, total) >> rng.integers(0, 64, total)
        for total in sizes.sum(axis=1)
    ]
    blocks = pack_runs(columns, sizes)
    assert len(blocks) == len(lengths)
    for offset in (0, 1):
        unpacked_columns, unpacked_sizes = unpack_runs(blocks[offset:], 3)
        assert unpacked_sizes.tolist() == sizes[:, offset:].tolist()
        for actual, column, run_sizes in zip(
            unpacked_columns, columns, sizes, strict=True
        ):
            assert actual.tolist() == column[run_sizes[:offset].sum() :].tolist()


def test_single_row_block_is_encoded_compactly():
    assert pack_runs([np.array([127]), np.array([128])], [1]).to_pylist() == [
        bytes([0, 1, 1, 127, 128, 1])
    ]


def test_indices_are_grouped_by_shard_and_round_trip_through_delta_encoding():
    indices, shards, sizes = runs_by_shard(np.array([70_000, 0, 70_000, 3, 0]))
    assert (indices.tolist(), shards.tolist(), sizes.tolist()) == (
        [1, 4, 3, 0, 2],
        [0, 3, 70_000],
        [2, 1, 2],
    )
    assert delta_encode(indices, sizes).tolist() == [1, 3, 3, 0, 2]
    assert (
        delta_decode(delta_encode(indices, sizes), sizes).tolist() == indices.tolist()
    )
