"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory path that may not exist yet. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in the directory."""
        return self._files.exists(self._as_path(self._path, name))

    def touch(self, name: str) -> None:
        """Create an empty file at the relative path ``name``, which must not exist yet."""
        self._files.create(self._as_path(self._path, name), False).close()
