"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)

    def address(self) -> str:
        """Return the folder's fully qualified path, including the file system scheme."""
        return self._root.toString()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._root.depth()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, which may be a glob."""
        matches = self._files.globStatus(self._root) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or folder called `name` exists."""
        return self._files.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def file_uris(self, pattern: str) -> list[str]:
        """Return the URIs of the non-empty files that match a glob pattern."""
        files = (
            status
            for status in self._glob(pattern)
            if status.isFile() and status.getLen()
        )
        return [status.getPath().toUri().toString() for status in files]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has published {self._child(name).toString()}."
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if `new_name` already exists."""
        if self.holds(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Can't rename {self._child(name).toString()} to {new_name}.")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Use only on folders created by this run."""
        self._files.deleteOnExit(self._root)

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
