"""Folder operations on any Hadoop-compatible file system (HDFS, object store, local)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessible to the whole cluster. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._fs = self._entry().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_children: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str = ""):
        return self._hadoop_path(self / name)

    def qualified_path(self) -> str:
        """Return the path with scheme and authority, for readers that lack Hadoop's defaults."""
        return self._fs.makeQualified(self._entry()).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._entry())

    def exists(self) -> bool:
        return self._fs.exists(self._entry())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        return self.has(name) and self._fs.getFileStatus(self._entry(name)).isFile()

    def is_empty(self) -> bool:
        """Return whether the folder contains no files at any depth."""
        return not (self.exists() and self._fs.listFiles(self._entry(), True).hasNext())

    def names(self, pattern: str) -> list[str]:
        """List the names of files and folders matching a glob pattern, such as ``a/day=*``."""
        matches = self._fs.globStatus(self._entry(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def holders_of(self, name: str, depth: int) -> list[str]:
        """Return the paths of folders containing ``name``, up to ``depth`` levels below this one."""
        patterns = (self._entry("*/" * level + name) for level in range(depth + 1))
        matches = (
            status
            for pattern in patterns
            for status in self._fs.globStatus(pattern) or []
        )
        return [status.getPath().getParent().toString() for status in matches]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(self / name)

    def new_child(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_children.add(name)
        return name

    def claim_child(self, name: str) -> None:
        """Register a subfolder as owned by this instance, unless it already exists."""
        if not self.has(name):
            self._own_children.add(name)

    def release_child(self, name: str) -> None:
        """Delete a subfolder if this instance owns it; otherwise do nothing."""
        if name in self._own_children:
            self._own_children.discard(name)
            self._fs.delete(self._entry(name), True)
