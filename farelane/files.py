"""Folder operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

from __future__ import annotations

from contextlib import closing
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@cache
def _get_java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


class Folder:
    """A folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _located(self):
        """The Hadoop `FileSystem` and `Path` for this folder."""
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _java(self, class_name: str):
        return _get_java_class(self.spark.sparkContext, class_name)

    def exists(self) -> bool:
        fs, hadoop_path = self._located
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._located
        fs.mkdirs(hadoop_path)

    def children(self, prefix: str) -> dict[str, Folder]:
        """Return the entries whose names start with `prefix`, keyed by name without the prefix."""
        fs, hadoop_path = self._located
        if not fs.exists(hadoop_path):
            return {}
        # Fetch the listing as one string, `{parent/a,parent/b}`, to avoid a JVM call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        separator = f",{paths[0].getParent()}/" if len(paths) else ","
        names = f",{listing[1:-1]}".split(separator)
        return {
            name.removeprefix(prefix): self / name
            for name in names
            if name.startswith(prefix)
        }

    def read(self, schema: StructType) -> DataFrame:
        """Read the folder as a Parquet table with the given schema."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder, failing if it already exists."""
        fs, hadoop_path = (self / name)._located
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        fs, hadoop_path = (self / name)._located
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_date(self, epoch_millis: int) -> None:
        """Set the modification time, which streaming file sources use to order files."""
        fs, hadoop_path = self._located
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def move_to(self, target: Folder) -> None:
        """Rename the folder so that all its files appear at `target` atomically."""
        fs, hadoop_path = self._located
        _, target_path = target._located
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(hadoop_path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        fs, hadoop_path = self._located
        fs.delete(hadoop_path, True)
