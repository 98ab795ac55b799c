import numpy as np
import pytest

from fleetscope.llm import ans, packing


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 1_200_000])
def test_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 50_000).astype("<u4")
    lengths = [0, n // 3, 0, n - n // 3]
    got = list(ans.decode_group(ans.encode_group([5, 5, -1, 2**40], lengths, ids)))
    assert [d for d, _ in got] == [5, 5, -1, 2**40] and [len(x) for _, x in got] == lengths
    assert np.array_equal(np.concatenate([x for _, x in got]), ids)


def test_a_block_can_be_read_from_its_checkpoints():
    ids = np.random.default_rng(1).integers(0, 300, 900_000).astype("<u4")
    counts = np.bincount(ids)
    table = ans.Table(np.arange(300, dtype=np.uint32), ans.frequencies(counts))
    block = ans.encode_block(ids.astype(np.int64), table.freq, table.start, ids)
    step = ans.CHECKPOINT * ans.LANES
    assert np.array_equal(ans.decode_block(block, table, 1, 2), ids[step:2 * step])
    assert np.array_equal(ans.decode_block(block, table, 3), ids[3 * step:])


def test_damage_is_noticed():
    group = bytearray(ans.encode_group([1], [1000], np.arange(1000, dtype="<u4")))
    group[-100] ^= 1
    with pytest.raises(ValueError):
        list(ans.decode_group(bytes(group)))


def test_two_shorter_pieces_replace_the_smallest():
    # Greedy filling puts 60 + 30 in the first bin; 60 + 21 + 19 fills it.
    bins, _ = packing.best_two_fit(np.asarray([60, 30, 21, 19]), 100)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_packing_random_lengths():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    bins, offsets = packing.best_two_fit(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100 and (offsets + lengths).max() <= 100
    assert bins.max() + 1 <= lengths.sum() / 100 * 1.01 + 1
