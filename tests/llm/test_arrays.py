"""Round-trip tests for packed blocks and sharded hash arrays."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from ordermill.llm import hash_arrays
from ordermill.llm.arrays import mix64
from ordermill.llm.blocks import BlockShuffle, pack, unpack_blocks
from ordermill.llm.hash_arrays import HashArrays, mappable_path

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 3), INT64_STRATEGY, st.integers(0, 300))))
def test_packed_records_are_unpacked_by_shard(records):
    shards, *columns = np.array(records, np.int64).reshape(-1, 3).T
    blocks = pack(shards, columns).to_pylist()
    for shard in range(4):
        shard_blocks = [row["block"] for row in blocks if row["shard"] == shard]
        unpacked = unpack_blocks(shard_blocks * 2, 2).view(np.int64).T.tolist()
        assert (
            unpacked
            == [[a, b] for target_shard, a, b in records if target_shard == shard] * 2
        )


def test_scatter_limits_block_count_and_balances_relays_with_many_shards():
    shuffle = BlockShuffle(20_000)
    blocks_per_shard = Counter()
    for sender in range(300):
        records = mix64(np.arange(3000) + 3000 * sender)
        blocks = shuffle.scatter(records % 20_000, [records])
        assert len(blocks) < 150
        blocks_per_shard.update(blocks["shard"].to_pylist())
    assert max(blocks_per_shard) < 20_000 and max(blocks_per_shard.values()) < 15


def build_populated_table(folder, size):
    table = HashArrays(str(folder), n_shards=3, width=2)
    hashes = np.sort(mix64(np.arange(size)))
    counts = np.array([hashes % 700 + 1, hashes >> 24])
    for shard in range(table.n_shards):
        shard_mask = table.shard_of(hashes) == shard
        table.write_shard(shard, hashes[shard_mask], counts[:, shard_mask])
    return table, hashes, counts


@pytest.mark.parametrize("size", [0, 1, 50, 100_000])
def test_lookup_returns_stored_counts_and_zero_for_missing_hashes(tmp_path, size):
    table, hashes, counts = build_populated_table(tmp_path, size)
    assert np.array_equal(table.look_up(hashes[::-1].copy()), counts[:, ::-1])
    assert not table.look_up(mix64(np.arange(size, size + 100_000))).any()


@pytest.fixture
def unmounted_store(spark, monkeypatch):
    store = Mock(wraps=SubTreeFileSystem("/", LocalFileSystem()))
    monkeypatch.setattr(
        hash_arrays, "arrow_location", lambda path: (store, path.lstrip("/"))
    )
    return store


def test_shards_in_unmounted_store_are_downloaded_and_memory_mapped(
    tmp_path, unmounted_store
):
    table, hashes, counts = build_populated_table(tmp_path, 500)
    assert np.array_equal(table.look_up(hashes), counts)


def test_concurrent_workers_share_one_download(tmp_path, unmounted_store):
    shard_path = tmp_path / "shard"
    content = bytes(range(256)) * 20_000
    shard_path.write_bytes(content)
    with ThreadPoolExecutor(8) as pool:
        (local_path,) = set(pool.map(mappable_path, [str(shard_path)] * 8))
    assert local_path != str(shard_path) and Path(local_path).read_bytes() == content
    assert unmounted_store.open_input_stream.call_count == 1


def test_missing_shard_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        HashArrays(str(tmp_path), 1, 1).look_up(mix64(np.arange(3)))
