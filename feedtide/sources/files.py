"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A reference to a folder, which may not exist yet."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def create(self) -> "Folder":
        if not self.holds("."):
            self._files.mkdirs(self._new_path(self.path))
        return self

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(
            self._new_path(self.path), self._new_path(target.path)
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        if not self.holds("."):
            return []
        entries = self._files.listStatus(self._new_path(self.path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def partitions(self) -> dict[str, "Folder"]:
        """Return the ``column=value`` partition folders, keyed by partition value."""
        return {
            name.partition("=")[2]: self.child(name)
            for name in self.names()
            if "=" in name
        }

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self.path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically via a rename; raise `FileExistsError` if it already exists."""
        temp_path = self._new_path(self.path, f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self.path, name)
        ):
            raise FileExistsError(self.child(name).path)

    @cached_property
    def _new_path(self) -> JavaClass:
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _files(self) -> JavaObject:
        return _get_file_system(self.spark, self._new_path(self.path))


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return _get_file_system(spark, path).getFileStatus(path).getLen()


def _get_file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
