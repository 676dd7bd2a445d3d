"""Named numpy arrays in a folder that all executors reach, memory-mapped by readers."""

from __future__ import annotations

import json
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else \
        (fs.LocalFileSystem(), folder)


def address(spark: SparkSession, folder: str) -> str:
    """The folder's full address. A path without a scheme lies in the cluster's default store,
    as it does for Spark, and not on each worker's own disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString()


def names(folder: str) -> frozenset[str]:
    """The files of a folder that were written to the end."""
    store, path = _filesystem(folder)
    found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return frozenset(f.base_name for f in found if not f.base_name.startswith("."))


def write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays into one file. It appears complete or not at all, so a task that is
    tried again, or twice at once, does no harm."""
    store, path = _filesystem(folder)
    store.create_dir(path, recursive=True)
    head = json.dumps({k: [a.dtype.str, len(a)] for k, a in arrays.items()}).encode()
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as file:
        file.write((len(head) + -len(head) % 8).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
        for array in arrays.values():
            data = np.ascontiguousarray(array)
            file.write(data.data if len(data) else b"")
            file.write(b"\0" * (-data.nbytes % 8))
    store.move(part, f"{path}/{name}")


def read(folder: str, name: str) -> dict[str, np.ndarray]:
    """Map the arrays of a file, which must be there. From a store that cannot be mapped, the
    file is copied into an unnamed temporary one first."""
    store, path = _filesystem(folder)
    path = f"{path}/{name}"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{name} is missing in {folder}")
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, dtype=np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as file:
            while block := file.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, dtype=np.uint8, mode="r")
    at = 8 + int.from_bytes(data[:8].tobytes(), "little")
    found = {}
    for key, (kind, count) in json.loads(data[8:at].tobytes()).items():
        size = np.dtype(kind).itemsize * count
        found[key] = data[at:at + size].view(kind)
        at += size + -size % 8
    return found
