"""Binary files written and read by tasks, on any file system that Arrow opens by URI."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri.replace("file:", "file://", 1))


class OutputFile:
    """A file that appears under its name only once it is complete, so a lost task leaves no half file there."""

    def __init__(self, uri: str):
        self.files, self.path = locate(uri)
        self.files.create_dir(os.path.dirname(self.path), recursive=True)
        self.partial = f"{self.path}.{uuid.uuid4().hex}.partial"
        self.stream = self.files.open_output_stream(self.partial, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def publish(self) -> None:
        self.stream.close()
        self.files.move(self.partial, self.path)


def discard(uri: str) -> None:
    """Delete a folder that the calling job has made for rows it no longer needs."""
    files, path = locate(uri)
    files.delete_dir(path)
