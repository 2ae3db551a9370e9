"""Lookup tables as sorted arrays of 64-bit hashes in a shared folder, mapped into memory by workers.

A table is cut into shards by the range of the hash.  Each shard is a few ``.npy`` files that one
task writes under a temporary name and then renames, so a task that is run again replaces its files
with the same ones.  Workers read only the pages that their lookups touch, and the machine's page
cache is shared by all its workers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; ascending with the hash.  At most 65536 shards."""
    return ((hashes >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int32)


def write_array(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}-{shard:05d}.npy"
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, path)


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str, shard: int) -> np.ndarray | None:
    """An array of a shard, mapped; None for a shard that no row fell into."""
    path = f"{folder}/{name}-{shard:05d}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


class HashArrays:
    """The columns ``names`` stored beside the sorted hashes ``hash_name``."""

    def __init__(self, folder: str, shards: int, hash_name: str, names: tuple[str, ...]):
        self.folder, self.shards, self.hash_name, self.names = folder, shards, hash_name, names

    def probe(self, hashes: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
        """For ascending ``hashes``, shard by shard: their slice, the shard, each one's row there
        and whether it is there."""
        cuts = np.searchsorted(shard_of(hashes, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(int(cuts[shard]), int(cuts[shard + 1]))
            keys = _mapped(self.folder, self.hash_name, int(shard))
            if keys is None or not len(keys):
                continue
            row = np.minimum(np.searchsorted(keys, hashes[own]), len(keys) - 1)
            yield own, int(shard), row, keys[row] == hashes[own]

    def column(self, name: str, shard: int) -> np.ndarray:
        return _mapped(self.folder, name, shard)

    def get(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Each column's values for ascending ``hashes``, as float64; 0 where a hash is absent."""
        out = [np.zeros(len(hashes)) for _ in self.names]
        for own, shard, row, found in self.probe(hashes):
            for values, name in zip(out, self.names):
                values[own] = np.where(found, self.column(name, shard)[row], 0)
        return out
