"""Whole files on the storage that the driver and all executors share."""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs


def shared_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path for a local path or a URI such as ``hdfs://`` or ``s3://``."""
    if re.match(r"[a-z][a-z0-9+.-]*://", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.normpath(path.removeprefix("file:")).replace("//", "/")


def write_file(path: str, content: bytes) -> None:
    """Write a file so that readers see all of it or nothing.

    The bytes go to a name of their own first.  A task that runs twice writes
    the same content twice, so either copy may win.
    """
    store, target = shared_filesystem(path)
    store.create_dir(os.path.dirname(target), recursive=True)
    draft = f"{os.path.dirname(target)}/_{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(draft) as out:
        out.write(content)
    store.move(draft, target)
