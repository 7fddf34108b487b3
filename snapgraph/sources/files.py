"""Path helpers built on the Hadoop FileSystem API, for local disk, HDFS and object stores."""

from contextlib import closing
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession

Location = str | PathLike


def join(folder: Location, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: Location):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: Location) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, pattern: Location) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def is_folder(spark: SparkSession, location: Location) -> bool:
    """Return whether a path is a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return a fully qualified URI. A catalog would resolve a relative path in the warehouse."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def head(spark: SparkSession, location: Location, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its extension implies a codec."""
    file_system, path = _resolve_hadoop_path(spark, location)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(path)
    with closing(file_system.open(path)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(n_bytes)
        )


def touch(spark: SparkSession, location: Location) -> None:
    """Create an empty file and any missing parent folders. The file must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


class TemporaryFolder:
    """A uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: Location):
        self.path = join(parent, f"snapgraph-{uuid4().hex}")
        self._file_system, self._root = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._root)
        self._file_system.deleteOnExit(self._root)

    def remove(self, name: str) -> None:
        """Recursively delete one entry without waiting for the application to exit."""
        self._file_system.delete(self._root.suffix(f"/{name}"), True)
