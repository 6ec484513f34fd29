"""Minimal Hadoop FileSystem wrapper that works on any storage Spark can access."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches the output of Hadoop's FileStatus.toString() for a file.
_FILE_STATUS_PATTERN = r"(?s)\{path=(.*); isDirectory=false; length=(\d+);"


class Folder:
    """A folder in cluster storage, identified by path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        # Fetch a single "{path,path}" string to avoid several JVM round trips per entry.
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.full_path()}/")[1:])

    def files(self) -> DataFrame:
        """Recursively list the `path` and `length` of every file, including hidden files.

        The listing stays in the JVM, where Spark keeps its own listing of any folder it reads.
        """
        jvm = self._jvm
        leaf_statuses = (
            jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(
                self._system, self._path
            )
        )
        entries = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            leaf_statuses
        ).toArray()
        status_strings = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(entries)
        # Copy back into the Object[] because Py4J cannot pass a String[] in its place.
        jvm.System.arraycopy(status_strings, 0, entries, 0, len(entries))
        listing = self._spark._jsparkSession.createDataset(
            jvm.java.util.Arrays.asList(entries),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        return DataFrame(listing.toDF(), self._spark).select(
            F.regexp_extract("value", _FILE_STATUS_PATTERN, 1).alias("path"),
            F.regexp_extract("value", _FILE_STATUS_PATTERN, 2)
            .cast("long")
            .alias("length"),
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def copy_to(self, path: str) -> None:
        target = Folder(self._spark, path)
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._system.getConf(),
        )

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def publish_as(self, path: str) -> None:
        """Atomically rename the folder to its final path, failing if the target exists."""
        target = Folder(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not publish {self.full_path()} as {path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
