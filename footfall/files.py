"""File and directory operations through the Hadoop FileSystem API, using the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory. ``str(location)`` returns its path, and ``location / name`` returns a child."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    def is_local(self) -> bool:
        """Return whether the path is on a locally mounted file system."""
        return self._file_system.getUri().getScheme() == "file"

    def renames_in_one_step(self) -> bool:
        """Return whether directory renames are known to be atomic. Object stores move files one by one."""
        return self._file_system.getUri().getScheme() in ("file", "hdfs")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def make_folder(self) -> Location:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"cannot create {self}")
        return self

    def make_temporary_folder(self, name: str) -> Location:
        """Create a new subdirectory that is deleted when the application exits."""
        temp_dir = self / name
        if temp_dir.exists():
            raise FileExistsError(str(temp_dir))
        self._file_system.deleteOnExit(temp_dir.make_folder()._path)
        return temp_dir

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def move_over(self, target: Location) -> None:
        """Rename to ``target`` unless it already exists.

        Object stores rename by copying and deleting, so an earlier attempt may have already made the copy.
        """
        if not target.exists():
            self.move_to(target)

    def delete(self) -> None:
        """Delete recursively. Only use this on paths created by the current run."""
        self._file_system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()
