"""I/O for small metadata files on any file system Spark is configured for (HDFS, object store or local)."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for the file system containing `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_path, path)

    def reveal(self, temp_path: str, path: str) -> None:
        """Rename a fully written file or directory to its final path, making it visible to readers."""
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def make_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a directory that is deleted on application exit, and return a callback to delete it earlier.

        This is the only place the library deletes files. An existing path raises `FileExistsError` and is never reused.
        """
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        temp_dir = self._path(path)
        self._system.deleteOnExit(temp_dir)

        def cleanup() -> None:
            self._system.cancelDeleteOnExit(temp_dir)
            self._system.delete(temp_dir, True)

        return cleanup
