"""Directory operations on any Hadoop-compatible filesystem."""

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by path or URI. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def file_stamp(self, name: str) -> str | None:
        """Return a fingerprint of a file's size and modification time, or None for a directory."""
        status = self._fs.getFileStatus(self._at(name))
        return (
            f"{status.getLen()}@{status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(self / name)
