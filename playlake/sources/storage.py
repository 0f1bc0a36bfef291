"""Access to small metadata files, using the same file system and credentials as Spark's readers."""

import uuid

from pyspark.sql import SparkSession


class HadoopStorage:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_path(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it, filling in the cluster's default file system."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )

    def files_below(self, directory: str) -> list[str]:
        """Recursively list all files under `directory` as relative paths."""
        files = []
        for status in self._files.listStatus(self._path(directory)):
            name = status.getPath().getName()
            files += (
                [name]
                if status.isFile()
                else [
                    f"{name}/{file}" for file in self.files_below(f"{directory}/{name}")
                ]
            )
        return files

    def move(self, source: str, target: str) -> None:
        """Move a file to `target`, which must not already exist."""
        parent_dir = target.rpartition("/")[0]
        if not self.exists(parent_dir):
            self._files.mkdirs(self._path(parent_dir))
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class ScratchDirectory(HadoopStorage):
    """A randomly named temporary directory under `parent`. This is the only kind of directory that jobs delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self, *delete_first: str) -> None:
        """Delete the directory, starting with the files named in `delete_first`."""
        for path in (*(f"{self.path}/{name}" for name in delete_first), self.path):
            self._files.delete(self._path(path), True)
