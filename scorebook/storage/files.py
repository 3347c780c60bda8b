"""File utilities for table storage on any file system that Spark supports."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_FILES_OPEN_AT_ONCE = 16


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary folder and delete it on exit."""
        folder = f"{parent.rstrip('/')}/temporary-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting an existing target."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"can't move {source} to {target}")


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return each file's first non-blank line, or None, without reading further. Supports compressed files."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    io = spark._jvm.java.io
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    buffered_reader = io.BufferedReader
    stream_reader = io.InputStreamReader
    # Spark's readers support more compression codecs than Hadoop's.
    open_file = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(file_path: str) -> str | None:
        path = to_path(file_path)
        if not path.getFileSystem(hadoop_conf).getFileStatus(path).getLen():
            return None
        with closing(
            buffered_reader(stream_reader(open_file(hadoop_conf, path), "UTF-8"))
        ) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(" ")), None)

    with ThreadPoolExecutor(_FILES_OPEN_AT_ONCE) as pool:
        return list(pool.map(read_first_line, paths))
