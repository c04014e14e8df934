"""Hadoop file system operations that Spark's reader and writer APIs do not provide."""

from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
_PARQUET_TRAILER_BYTES = 8


class Location:
    """A file or directory, resolved with the session's Hadoop configuration and credentials."""

    def __init__(
        self, spark: SparkSession, path: str, system: JavaObject | None = None
    ):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        if system is None:
            system = self._path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        self._system = system

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self._text.rstrip('/')}/{child}", self._system)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def parquet_schema(self) -> pa.Schema | None:
        """Return the schema of the first Parquet file at this path, or None if there is none."""
        if not self._system.exists(self._path):
            return None
        files = self._system.listFiles(self._path, False)
        while files.hasNext():
            status = files.next()
            path, size = status.getPath(), status.getLen()
            if size and not path.getName().startswith(("_", ".")):
                with closing(self._system.open(path)) as stream:
                    stream.seek(size - _PARQUET_TRAILER_BYTES)
                    footer_length = int.from_bytes(stream.readNBytes(4), "little")
                    stream.seek(size - _PARQUET_TRAILER_BYTES - footer_length)
                    return pq.read_schema(pa.BufferReader(bytes(stream.readAllBytes())))
        return None

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def rename_to(self, target: "Location") -> None:
        """Rename the file, raising ``FileExistsError`` if ``target`` exists or the rename fails."""
        if self._system.exists(target._path) or not self._system.rename(
            self._path, target._path
        ):
            raise FileExistsError(str(target))

    def remove(self) -> None:
        self._system.delete(self._path, True)
