"""File system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, with the prefix removed."""
        if not self._files.isDirectory(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def create(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"Cannot create {self.path}")

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small new file and return its fully qualified URI."""
        path = self._files.makeQualified(self._path.suffix(f"/{name}"))
        with closing(self._files.create(path, False)) as file:
            file.write(content)
        return path.toUri().toString()


class TemporaryFolder(Folder):
    """A newly created folder with a random name. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/halfstar-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
