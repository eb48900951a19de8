"""Task-side access to shared storage (a mounted disk, HDFS, S3, GCS or Azure) through Arrow filesystems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark import TaskContext

MAX_OPEN_FILES = 16
WRITE_BUFFER_BYTES = 1 << 20


class SharedFiles:
    """File access under `folder`, which must include a URI scheme. Use as a context manager to close read handles."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            self._store = fs.LocalFileSystem()
            self._folder = re.sub("^file:/+", "/", folder)
        else:
            self._store, self._folder = fs.FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@")
            )
        self._open: dict[str, NativeFile] = {}

    def __enter__(self) -> "SharedFiles":
        return self

    def __exit__(self, *error: object) -> None:
        for file in self._open.values():
            file.close()

    @contextmanager
    def create(self, filename: str) -> Iterator[NativeFile]:
        """Open a new file for writing."""
        self._store.create_dir(self._folder)
        with self._store.open_output_stream(
            f"{self._folder}/{filename}", None, WRITE_BUFFER_BYTES
        ) as file:
            yield file

    def read(self, filename: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range, or the whole file by default. Open file handles are kept in an LRU cache."""
        file = (
            self._open.pop(filename)
            if filename in self._open
            else self._store.open_input_file(f"{self._folder}/{filename}")
        )
        self._open[filename] = file
        if len(self._open) > MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return file.read_at(file.size() - offset if length is None else length, offset)


def unique_filename() -> str:
    """Return a filename that is unique across task attempts, so a retry never writes to a failed attempt's file."""
    return f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
