"""Small-file I/O and directory listing on any file system Spark is configured for."""

import re
import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so it uses the same credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, HADOOP_PATH_CLASS)
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._location.toString()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def find(self, pattern: str) -> list[str]:
        """Search recursively for entry names matching `pattern` and return one glob per depth that has matches."""
        return [
            f"{level}/{pattern}"
            for level in self._levels()
            if self._matches(f"{level}/{pattern}")
        ]

    def hidden_folders(self) -> list[str]:
        """Recursively list the directories that Spark skips because of a leading underscore or dot."""
        hidden = (
            entry
            for pattern in self.find("[_.]*")
            for entry in self._matches(pattern)
            if entry.isDirectory()
        )
        paths = [entry.getPath().toString() for entry in hidden]
        return [path for path in paths if not re.search("/_[^/]*=[^/]*$", path)]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Never overwrites an existing entry."""
        if self.holds(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} exists already")

    def make(self) -> str:
        """Create the directory if it does not exist and return its path."""
        self._files.mkdirs(self._location)
        return self.path

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _levels(self) -> Iterator[str]:
        level = escape_glob(self.path)
        while self._matches(f"{level}/*"):
            yield level
            level += "/*"

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._new_path(pattern)) or []

    def _entry(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")
