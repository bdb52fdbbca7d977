"""Small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    def path(self, rel_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{rel_path}"

    def names(self, rel_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        directory = self._at(rel_path)
        if not self._fs.exists(directory):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(directory)
        )

    def leaves(self, rel_path: str, depth: int) -> list[str]:
        """List the ``name=value`` partition directories ``depth`` levels below a subdirectory."""
        paths = [rel_path]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.names(path)
                if "=" in name
            ]
        return paths

    def stamp(self, rel_path: str) -> tuple[int, int] | None:
        """Return a file's modification time and size, or ``None`` if the path is not a file.

        A directory's own metadata does not reliably reflect changes to its contents.
        """
        path = self._at(rel_path)
        if not self._fs.isFile(path):
            return None
        status = self._fs.getFileStatus(path)
        return status.getModificationTime(), status.getLen()

    def listing(self, rel_path: str) -> list[tuple[str, int, int]]:
        """Return sorted ``(path, mtime, size)`` tuples for a file or all files under a directory."""
        base_path = self._at(rel_path)
        files = []
        pending = [base_path] if self._fs.exists(base_path) else []
        while pending:
            for entry in self._fs.listStatus(pending.pop()):
                path = entry.getPath()
                if entry.isDirectory():
                    pending.append(path)
                else:
                    files.append(
                        (path.toString(), entry.getModificationTime(), entry.getLen())
                    )
        return sorted(files)

    def size(self, rel_path: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._fs.getContentSummary(self._at(rel_path)).getLength()

    def read_text(self, rel_path: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.root)).toUri().toASCIIString()
        )

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a UTF-8 text file with the same semantics as ``create``."""
        self.create(rel_path, text.encode())

    def create(self, rel_path: str, content: bytes) -> None:
        """Create a file by writing to a temporary path and renaming, hiding partial writes.

        Raises ``FileExistsError`` if the target exists. This is not safe to use as a lock.
        """
        temp_path = self._at(f"{rel_path}.{uuid4().hex}.draft")
        target = self._at(rel_path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            error_type = FileExistsError if self._fs.exists(target) else OSError
            raise error_type(f"cannot create {self.path(rel_path)}")

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on Spark application exit, and return its name."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return name

    def remove(self, rel_path: str) -> None:
        """Delete a file or directory. Callers must only pass paths they created in this run."""
        path = self._at(rel_path)
        self._fs.delete(path, True)
        self._fs.cancelDeleteOnExit(path)

    def _at(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
