"""Directory listing and marker file utilities for any file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Name prefixes of the entries that Spark's writers and output committers create in a table directory.
WRITER_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` within it, exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def require_replaceable(self, partition_column: str | None = None) -> None:
        """Raise ``FileExistsError`` if an overwrite would delete anything other than previous Spark output."""
        allowed_prefixes = (
            (*WRITER_PREFIXES, f"{partition_column}=")
            if partition_column
            else WRITER_PREFIXES
        )
        if unexpected_names := [
            name for name in self.names() if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"Not replacing {self.path}: {unexpected_names[0]} is no part of a published table"
            )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._root)

    @contextmanager
    def existing_briefly(self) -> Iterator[None]:
        """Create the directory and delete it when the block exits. Raise if it already exists."""
        self.create_temporary()
        try:
            yield
        finally:
            self._fs.delete(self._root, True)
            self._fs.cancelDeleteOnExit(self._root)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise if ``new_name`` already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
