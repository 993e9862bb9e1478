"""Arbitrarily large integer-to-float maps, stored as sorted hashes in memory-mapped files.

Tasks write the files to shared storage, and each executor fetches one copy, which all its workers
memory-map. No single process has to collect the maps, and they use no private worker memory.
"""

import math
import uuid
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from addressflow.llm.arrays import mix64, lengths_to_offsets
from addressflow.llm.shared_files import create_shared_file
from addressflow.session import new_scratch_folder

ENTRIES_PER_FILE = 4_000_000
# Keys are partitioned into files modulo a prime, so that every bit affects the partition.
_PRIME = 1_000_003


class HashArrays:
    """``n_maps`` lookup maps, built from about ``n_entries`` rows of ``(map, key, value)``."""

    def __init__(self, entries: DataFrame, n_maps: int, n_entries: int):
        spark = entries.sparkSession
        self._n_maps = n_maps
        self._n_files = max(math.ceil(n_entries / ENTRIES_PER_FILE), 1)
        folder = new_scratch_folder(spark)

        def write_partition(partition: pa.Table) -> pa.Table:
            name = _write_file(partition, n_maps, folder)
            return pa.table({"part": partition["part"][:1], "name": [name]})

        partitioned = entries.selectExpr(
            "*", f"pmod(key, {_PRIME}) % {self._n_files} AS part"
        )
        files = partitioned.groupBy("part").applyInArrow(
            write_partition, "part BIGINT, name STRING"
        )
        self._names = dict(files.collect())
        for name in self._names.values():
            spark.sparkContext.addFile(f"{folder}/{name}")

    def get(self, number: int, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up unsigned ``keys`` in map ``number`` by binary search."""
        result = np.full(len(keys), default, float)
        parts = keys.view(int) % _PRIME % self._n_files
        for part, (offsets, hashes, values) in self._files.items():
            span = slice(*offsets[number : number + 2])
            key_idx = np.flatnonzero(parts == part)
            if span.start < span.stop:
                queries = mix64(keys[key_idx])
                pos = np.searchsorted(hashes[span][:-1], queries)
                result[key_idx] = np.where(
                    hashes[span][pos] == queries, values[span][pos], default
                )
        return result

    @cached_property
    def _files(self) -> dict[int, tuple[np.ndarray, ...]]:
        files = {}
        for part, name in self._names.items():
            data = np.asarray(np.memmap(SparkFiles.get(name), np.uint64, "r"))
            offsets, entries = np.split(data, [self._n_maps + 1])
            files[part] = (
                offsets,
                entries[: offsets[-1]],
                entries[offsets[-1] :].view(float),
            )
        return files


def _write_file(entries: pa.Table, n_maps: int, folder: str) -> str:
    """Write the map offsets, sorted hashes and values, in that order; return the file name."""
    map_ids = entries["map"].to_numpy()
    hashes = mix64(entries["key"].to_numpy().view(np.uint64))
    order = np.lexsort((hashes, map_ids))
    name = f"hashes-{uuid.uuid4().hex}.bin"
    with create_shared_file(folder, name) as stream:
        stream.write(lengths_to_offsets(np.bincount(map_ids, minlength=n_maps)))
        stream.write(hashes[order])
        stream.write(entries["value"].to_numpy()[order])
    return name
