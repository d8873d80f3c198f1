"""Lightweight file operations on any file system that Spark is configured to access."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

NAMES_PER_TASK = 10_000

_CHECKSUM_FILE = r"(?s)\A(?:\..*)?\.crc\z"


class Location:
    """A file or directory path, resolved with the same Hadoop configuration and credentials as Spark's own I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def is_local(self) -> bool:
        """Return whether this path is on the local file system, including shared mounts."""
        return self._fs.getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist.

        Intended for small directories, such as a store's root.
        """
        if not self.exists():
            return []
        # Fetch the whole listing in one JVM call rather than one per file.
        listing = self._children().mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def listing(self) -> DataFrame:
        """List an input directory non-recursively as a ``file_name`` DataFrame, keeping the names in the JVM."""
        return self.counted_listing()[0]

    def counted_listing(self) -> tuple[DataFrame, int]:
        """Return the :meth:`listing` and the directory's entry count. The count includes hidden checksum files."""
        if self.is_local():
            # Hadoop's listStatus also fetches each file's size and modification time, which is far slower.
            names = self._java("org.apache.hadoop.fs.FileUtil").list(
                self._fs.pathToFile(self._path)
            )
            children = self._java("scala.Predef").genericWrapArray(names)
        else:
            children = self._children()
        count = children.size()
        paths = self._java("scala.jdk.javaapi.CollectionConverters").asJavaCollection(
            children
        )
        to_string = self._java(
            "org.apache.commons.collections4.TransformerUtils"
        ).stringValueTransformer()
        path_strings = self._java(
            "org.apache.commons.collections4.CollectionUtils"
        ).collect(paths, to_string)
        if count > NAMES_PER_TASK:
            # Spark evaluates a local relation on a single thread, once for every plan that references it.
            n_partitions = max(
                math.ceil(count / NAMES_PER_TASK),
                self._spark.sparkContext.defaultParallelism,
            )
            path_strings = self._spark._jsc.parallelize(
                path_strings, n_partitions
            ).rdd()
        dataset = self._spark._jsparkSession.createDataset(
            path_strings, self._java("org.apache.spark.sql.Encoders").STRING()
        )
        names_df = DataFrame(dataset.toDF(), self._spark).select(
            substring_index("value", "/", -1).alias("file_name")
        )
        return (
            names_df.where(~col("file_name").rlike(_CHECKSUM_FILE))
            if self.is_local()
            else names_df
        ), count

    def first_match(self, pattern: str) -> str | None:
        """Return the first path matching the glob ``pattern``, relative to this directory, or ``None``."""
        matches = self._fs.globStatus((self / pattern)._path)
        return (
            matches[0].getPath().toString().removeprefix(f"{self.uri}/")
            if matches
            else None
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist. It is deleted on exit unless :meth:`keep` is called."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel delete-on-exit for a directory created by :meth:`make_temporary_folder`."""
        self._fs.cancelDeleteOnExit(self._path)

    def discard(self) -> None:
        """Delete a directory created by :meth:`make_temporary_folder` now. Any other path raises ``ValueError``."""
        if not self._fs.cancelDeleteOnExit(self._path):
            raise ValueError(
                f"{self.uri} is not a temporary folder of this application"
            )
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        self._write(self._fs, self, text)

    def replace_text(self, text: str, temp_file: Location) -> None:
        """Atomically replace this file by writing ``text`` to a new ``temp_file`` and renaming it into place."""
        if self.is_local():
            # Use the raw file system: a local rename is only atomic if there is no checksum file to move as well.
            self._write(self._fs.getRaw(), temp_file, text)
            if not self._fs.getRaw().rename(temp_file._path, self._path):
                raise OSError(f"Cannot move {temp_file.uri} to {self.uri}")
            return
        temp_file.write_text(text)
        rename_options = self._java("org.apache.hadoop.fs.Options$Rename")
        overwrite = self._spark.sparkContext._gateway.new_array(rename_options, 1)
        overwrite[0] = rename_options.OVERWRITE
        self._java("org.apache.hadoop.fs.FileUtil").rename(
            self._fs, temp_file._path, self._path, overwrite
        )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    @staticmethod
    def _write(fs, file: Location, text: str) -> None:
        stream = fs.create(file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _children(self):
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        return self._java("scala.Predef").genericWrapArray(paths)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
