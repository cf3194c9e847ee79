"""File operations through the Hadoop FileSystem API, using Spark's configuration."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        # Concatenate the paths in the JVM to make one Py4J call instead of several per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def create_empty(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()
