"""Parquet tables with atomic writes, safe against a job failing mid-write.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write
goes to a new numbered folder and is committed only once Spark writes its success marker::

    <table>/write=<number>-<label>/[<partition column>=<value>/]part-*.parquet
    <table>/write=<number>-<label>/_SUCCESS

Readers never see a partial write, and a restarted job can use the labels of committed writes to
skip completed work. This module never deletes data; the folders listed by ``superseded`` must be
cleaned up separately. Each table supports only one writer at a time.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimtide.sources.files import Folder

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# With up to this many output partitions, skip the shuffle and let every task write to each one.
_FILES_PER_TASK = 4


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


class StoredTable(ABC):
    """Base class for tables with atomic writes. If omitted, ``schema`` is inferred from the stored files."""

    partition_by: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return list(map(self._label_of, self._finished()))

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the folders that contain the table's current data."""

    def read(self) -> DataFrame:
        """Read the table's current data."""
        return self._read(self.folders())

    def file_pattern(self) -> str | None:
        """Return a glob for reading :meth:`folders` with plain Spark, or None if they have no data files."""
        relative_paths = [
            folder.removeprefix(f"{self.path}/") for folder in self.folders()
        ]
        has_files = any(
            self._folder.find(f"{path}/*.parquet") for path in relative_paths
        )
        return f"{self.path}/{{{','.join(relative_paths)}}}" if has_files else None

    def _label_of(self, folder: str) -> str:
        return folder.removeprefix(f"{self.path}/").partition("/")[0].partition("-")[2]

    def _finished(self) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in self._folder.find("write=*/_SUCCESS")
        ]

    def _next_write(self, label: str) -> str:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', got {label!r}"
            )
        versions = [
            int(folder.rpartition("=")[2].partition("-")[0])
            for folder in self._folder.find("write=*")
        ]
        return f"write={max(versions, default=0) + 1:08d}-{label}"

    def _write(
        self, df: DataFrame, write_dir: str, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{self.path}/{write_dir}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).mode("append").parquet(folder)
        if not self._folder.find(f"{write_dir}/_SUCCESS"):
            raise RuntimeError(
                f"The session's output committer did not mark {folder} as finished"
            )
        return folder

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing is stored at {self.path}")
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            return reader.parquet(*folders).drop("write")
        return reader.schema(self.schema).parquet(*folders).select(*self.schema.names)


class SnapshotTable(StoredTable):
    """A table that is fully replaced on each write."""

    def replace(self, df: DataFrame, label: str = "build") -> str:
        """Write ``df`` as the new snapshot and return its folder."""
        return self._write(df, self._next_write(label))

    def folders(self) -> list[str]:
        """Return the folder of the latest committed write, if any."""
        return self._finished()[-1:]

    def superseded(self) -> list[str]:
        """Return the folders older than the current snapshot."""
        committed = self._finished()
        return [
            folder
            for folder in self._folder.find("write=*")
            if committed and folder < committed[-1]
        ]


class GrowingTable(StoredTable):
    """A table where each write appends rows."""

    def append(self, df: DataFrame, label: str = "load") -> None:
        """Append ``df`` atomically."""
        self._write(df, self._next_write(label))

    def folders(self) -> list[str]:
        """Return the folders of all committed writes."""
        return self._finished()

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all committed writes, or only those with the given labels."""
        return self._read(
            [
                folder
                for folder in self.folders()
                if labels is None or self._label_of(folder) in labels
            ]
        )


class PartitionedTable(StoredTable):
    """A table partitioned by one non-null date or integer column; each write replaces selected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def replace(
        self, df: DataFrame, partitions: Sequence[object], label: str = "build"
    ) -> None:
        """Overwrite ``partitions`` atomically. A listed partition with no rows in ``df`` becomes empty."""
        write_dir = self._next_write(label)
        for value in partitions:
            self._folder.make(f"{write_dir}/{self.partition_by}={value}")
        if len(partitions) > _FILES_PER_TASK:
            # Rebalance to get a few evenly sized files per partition and split skewed partitions across tasks.
            df = df.hint("rebalance", self.partition_by)
        self._write(df, write_dir, [self.partition_by])

    def folders(self) -> list[str]:
        """Return the latest committed folder of each partition."""
        return list(self.partitions().values())

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its latest committed folder."""
        committed = set(self._finished())
        folders = [
            folder
            for folder in self._partition_folders()
            if folder.rpartition("/")[0] in committed
        ]
        return {folder.rpartition("=")[2]: folder for folder in folders}

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all partitions, or only the given ones."""
        current = self.partitions()
        requested = current if partitions is None else map(str, partitions)
        return self._read([current[value] for value in requested if value in current])

    def superseded(self) -> list[str]:
        """Return the partition folders replaced by a later committed write."""
        current = self.partitions()
        return [
            folder
            for folder in self._partition_folders()
            if folder < current.get(folder.rpartition("=")[2], "")
        ]

    def _partition_folders(self) -> list[str]:
        return self._folder.find(f"write=*/{self.partition_by}=*")
