"""Files that tasks write to shared storage and that each executor's workers memory-map."""

import os
import pickle
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from addressflow.llm.arrays import lengths_to_offsets

_ALIGNMENT = 8


def create_shared_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing in ``folder``, a Spark-style path or URI."""
    # Hadoop and Arrow use different URI schemes for S3.
    uri = (
        re.sub("^s3[an]:", "s3:", folder) if ":/" in folder else os.path.abspath(folder)
    )
    filesystem, path = FileSystem.from_uri(uri)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}")


def write_model(model: object, folder: str) -> str:
    """Pickle a model with out-of-band array buffers for ``MappedModels``; return the file name.

    Each task attempt writes to a unique name, so retried or failed attempts are harmless.
    """
    buffers = []
    name = f"model-{uuid.uuid4().hex}.bin"
    pickled = cloudpickle.dumps(model, protocol=5, buffer_callback=buffers.append)
    segments = [pickled, *(buffer.raw() for buffer in buffers)]
    with create_shared_file(folder, name) as stream:
        stream.write(np.array([len(segments), *map(len, segments)], np.int64))
        for segment in segments:
            stream.write(segment)
            stream.write(bytes(-len(segment) % _ALIGNMENT))
    return name


class MappedModels:
    """An iterable, for use in tasks, of the models that ``write_model`` saved under ``names``.

    Each executor fetches the files once. Their arrays are memory-mapped read-only, so the
    combined size of the models may exceed the memory of any one process.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]):
        self._names = list(names)
        for name in self._names:
            spark.sparkContext.addFile(f"{folder}/{name}")

    def __iter__(self) -> Iterator:
        return iter(self._models)

    @cached_property
    def _models(self) -> list:
        return [_memory_map_model(SparkFiles.get(name)) for name in self._names]


def _memory_map_model(path: str) -> object:
    mapped = np.asarray(np.memmap(path, np.int64, "r"))
    sizes, payload = np.split(mapped[1:], mapped[:1])
    starts = lengths_to_offsets(sizes + -sizes % _ALIGNMENT)
    pickled, *buffers = (
        payload.view(np.uint8)[start : start + size]
        for start, size in zip(starts, sizes)
    )
    return pickle.loads(pickled, buffers=buffers)
