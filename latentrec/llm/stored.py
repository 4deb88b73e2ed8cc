"""Arrays in shared storage that workers map into memory.

Each array is a file of its own in a folder that all executors reach.  Every
attempt of a task writes under new names and returns them, so an attempt that
was lost or repeated leaves nothing half written in use.
"""

from __future__ import annotations

from pathlib import PurePosixPath
from uuid import uuid4

import numpy as np
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), str(PurePosixPath("/", (rest or path).lstrip("/")))
    return fs.FileSystem.from_uri(path)


def store(folder: str, array: np.ndarray) -> str:
    """Write an array as a new file of ``folder`` and return its path."""
    name = f"{uuid4().hex}.npy"
    storage, inner = _located(folder)
    storage.create_dir(inner, recursive=True)
    with storage.open_output_stream(f"{inner}/{name}") as out:
        np.save(out, array)
    return f"{folder}/{name}"


def mapped(path: str) -> np.ndarray:
    """The array of a file, mapped into memory where the storage is mounted, read whole elsewhere."""
    storage, inner = _located(path)
    if isinstance(storage, fs.LocalFileSystem):
        return np.load(inner, mmap_mode="r")
    with storage.open_input_file(inner) as file:
        return np.load(file)
