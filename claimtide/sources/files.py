"""File operations that Spark has no API for, implemented with the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, identified by its fully qualified ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {path!r} as a pattern; choose a folder with a plain name"
            )
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted absolute paths under this directory that match a glob pattern."""
        matches = self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        return sorted(file_status.getPath().toString() for file_status in matches or ())

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file in this directory."""
        return self._files.isFile(self._hadoop_path(f"{self.path}/{name}"))

    def make(self, name: str) -> None:
        """Create the subdirectory ``name``, including any missing parents."""
        self._files.mkdirs(self._hadoop_path(f"{self.path}/{name}"))
