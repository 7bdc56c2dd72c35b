"""Access folders and small metadata files on any Hadoop-compatible file system."""

import logging
import os
import threading
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_rename_lock = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A folder on a Hadoop file system. It may not exist yet."""

    url: str
    _file_system: JavaObject
    _path_of: JavaClass

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Resolve a path or URL against the session's default file system."""
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = path_class(location)
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(file_system.makeQualified(path).toString(), file_system, path_class)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(f"{self.url}/{name}", self._file_system, self._path_of)

    def exists(self) -> bool:
        return self._file_system.exists(self._path())

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        entries = self._file_system.listStatus(self._path()) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path())

    def new_child(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder."""
        url = f"{self.url}/{prefix}-{uuid4().hex}"
        child = TemporaryFolder(url, self._file_system, self._path_of)
        child.create()
        return child

    def temporary_child(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder and mark it for deletion on application exit."""
        child = self.new_child(prefix)
        self._file_system.deleteOnExit(child._path())
        return child

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not (self / name).exists():
            return None
        stream = self._file_system.open((self / name)._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file if absent, and return whether this call created it.

        Exactly one concurrent writer succeeds, and readers never see a partial file. Across
        applications, this requires hard links or an atomic rename that does not overwrite.
        Within a single application, the guarantee holds on any file system.
        """
        target_path = (self / name)._path()
        temp_path = self._path_of(f"{self.url}.draft-{uuid4().hex}")
        self.create()
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._publish(temp_path, target_path)
        finally:
            self._file_system.delete(temp_path, False)

    def _publish(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        if self.url.startswith("file:"):
            # A POSIX rename silently overwrites an existing target, whereas a hard link fails.
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
            except FileExistsError:
                return False
            except OSError:
                logger.debug("%s has no hard links", self.url)
        with _rename_lock:
            renamed = not self._file_system.exists(
                target_path
            ) and self._file_system.rename(temp_path, target_path)
        if not renamed and not self._file_system.exists(target_path):
            raise OSError(f"could not create {target_path.toString()}")
        return renamed

    def _path(self) -> JavaObject:
        return self._path_of(self.url)


class TemporaryFolder(Folder):
    """A folder created by this application. This is the only folder type that can be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path(), True)
        self._file_system.cancelDeleteOnExit(self._path())
