"""Binary shard files in the cluster's shared storage, written and read in tasks.

Any store that Arrow's file systems know can hold them.  A file counts only
if the table of written files names it: a repeated task writes under another
name, and what a lost one left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


@contextmanager
def new_shard(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file in ``folder`` under a name of its own, with its location."""
    store, path = _opened(f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}")
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield f"{folder.rstrip('/')}/{path.rsplit('/', 1)[1]}", out


def open_shard(location: str) -> pa.NativeFile:
    """The file for reads at any offset."""
    store, path = _opened(location)
    return store.open_input_file(path)
