"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_small_file(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether ``path`` is a single file (not a directory) of at most ``max_bytes``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.isFile(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() <= max_bytes
    )


def list_folder(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return sorted entry names starting with ``prefix``, or an empty list if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, file_name: str, text: str) -> bool:
    """Atomically create ``folder`` with one small file; return False if another writer created it first.

    The file is written to a staging directory, which is then renamed. A rename never overwrites a
    non-empty directory, so reading the file back shows which concurrent writer succeeded.
    """
    file_system, hadoop_path = _resolve_path(spark, folder)
    staging_dir = hadoop_path.suffix(f".draft-{uuid4().hex}")
    write_bytes(spark, f"{staging_dir.toString()}/{file_name}", text.encode())
    return (
        file_system.rename(staging_dir, hadoop_path)
        and read_text(spark, f"{folder}/{file_name}") == text
    )


class ManagedFolder:
    """A directory with a unique random name. Data is only ever deleted from managed directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark

    def remove(self, child: str = "") -> None:
        """Recursively delete the directory, or only ``child`` if given."""
        file_system, hadoop_path = _resolve_path(self._spark, f"{self.path}/{child}")
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        file_system, hadoop_path = _resolve_path(self._spark, self.path)
        file_system.deleteOnExit(hadoop_path)
