"""Binary files that tasks write and read in the cluster's shared storage."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow import fs


@contextlib.contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[str, BinaryIO]]:
    """A new file in ``folder`` (a path or URI) under a name that no other attempt of the task uses.

    The caller reports the address it gets here as part of the task's result.
    Files of attempts that Spark gave up are in nobody's result and are never read.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}-{name}"
    with system.open_output_stream(f"{root}/{name}", compression=None) as file:
        yield f"{folder.rstrip('/')}/{name}", file


@contextlib.contextmanager
def stored_file(address: str) -> Iterator[BinaryIO]:
    """The file at ``address``, open for reading at any position."""
    system, path = fs.FileSystem.from_uri(address)
    with system.open_input_file(path) as file:
        yield file
