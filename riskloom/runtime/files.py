"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on a file system accessible to the Spark session."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path)
        # Concatenate in the JVM: one Py4J call per entry is slow for thousands of entries.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a folder that is deleted on application exit. Fails if it already exists.

        Returns a callback that deletes it early. This is the only deletion this class supports.
        """
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

        def delete_folder() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return delete_folder

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
