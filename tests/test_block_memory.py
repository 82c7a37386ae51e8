"""A worker's memory overhead for a maximum-size block must stay within a small multiple of the block size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fitledger.models import blocks, linear
from fitledger.models.blocks import BLOCK_ROWS, Block, TrainingSubset, to_list_array


@pytest.fixture(scope="module")
def block():
    x = np.random.default_rng(9).normal(size=(BLOCK_ROWS[1], 13))
    return Block(np.arange(len(x)), x, x.sum(axis=1), np.ones((len(x), 1), bool))


def run_with_peak_memory(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_packing_copies_once_and_unpacking_is_zero_copy(block):
    ids, x, y, state = block.take(np.random.default_rng(1).permutation(len(block.ids)))
    table = pa.table(
        {"id": ids, "x": to_list_array(x), "y": y, "splits": to_list_array(state)}
    )
    packed, pack_peak = run_with_peak_memory(
        lambda: blocks._pack_block(pa.Table.from_batches(table.to_batches(10_000)))
    )
    unpacked, unpack_peak = run_with_peak_memory(
        lambda: TrainingSubset().training(
            blocks._unpack_block(packed["block"][0].as_buffer())
        )
    )
    assert all(map(np.array_equal, unpacked[:3], block[:3]))
    assert pack_peak < 1.5 * block.x.nbytes and unpack_peak < block.x.nbytes / 10


def test_huber_pass_peak_memory_is_below_block_size(block):
    args = linear.HuberPredictor(np.full(13, 0.9), 0.0, 0.3), 1.35, np.zeros(14), block
    (gram, losses), peak = run_with_peak_memory(lambda: linear._huber_sums(*args))
    assert peak < block.x.nbytes
    expected_gram, expected_losses = linear._huber_slice_sums(*args)
    assert gram == pytest.approx(expected_gram, rel=1e-9) and losses == pytest.approx(
        expected_losses, rel=1e-12
    )
