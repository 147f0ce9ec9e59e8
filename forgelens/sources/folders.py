"""File system helpers for table storage, built on the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at the relative path."""
        return self._files.exists(self._child(relative_path))

    def total_bytes(self) -> int:
        """Return the total size of all files in the folder, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, subfolder: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See ``create_bytes``."""
        self.create_bytes(relative_path, text.encode())

    def create_bytes(self, relative_path: str, contents: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{relative_path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(contents))
        finally:
            stream.close()
        if self.has(relative_path) or not self._files.rename(
            temp_path, self._child(relative_path)
        ):
            raise FileExistsError(
                f"{self.uri}/{relative_path} was written by another job"
            )

    def _child(self, relative_path: str):
        return self._path.suffix(f"/{relative_path}")


class OwnedFolder(Folder):
    """A new, uniquely named folder. Only owned folders can be deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._path, True)
