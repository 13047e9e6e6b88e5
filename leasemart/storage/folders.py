"""Helpers for Hadoop file systems and for unique paths under the session's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

from pyspark.sql import SparkSession

from leasemart.session import is_single_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on a Hadoop file system, with file operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(_get_hadoop_conf(spark))
        self._root = self._files.makeQualified(raw_path)
        self.path: str = self._root.toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry. A fully qualified path is returned unchanged."""
        return self._entry(name).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def size_of(self, name: str) -> int:
        """Return the total size of a file or folder tree in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Fails if it already exists."""
        temp_name = f".{generate_unique_name('draft')}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_name, name)
        finally:
            self.remove(temp_name)

    def make(self, name: str = ".") -> None:
        """Create this folder or a subfolder."""
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for entries that the caller named and created."""
        self._files.delete(self._entry(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


def file_sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield each file's size in bytes, fetched lazily."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = _get_hadoop_conf(spark)
    for uri in uris:
        path = hadoop_path(java_uri(uri))
        yield path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()


def generate_unique_name(prefix: str) -> str:
    """Append a UUID to `prefix` to make it unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. Only single-process sessions may fall back to a temporary folder."""
    path = _get_configured_shared_path(spark)
    if not path and not is_single_process(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, path or _get_temp_path())


def prepare_shared_folder(spark: SparkSession, default_path: str) -> None:
    """Create the shared folder up front to fail fast on a bad path. Uses `default_path` if none is configured."""
    if not _get_configured_shared_path(spark):
        spark.sparkContext.setCheckpointDir(Folder(spark, default_path).path)
    get_shared_folder(spark).make()


def resolve_output_path(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else get_shared_folder(spark).path_of(generate_unique_name(label))
    )


def _get_configured_shared_path(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


@cache
def _get_temp_path() -> str:
    return f"file:{tempfile.mkdtemp(prefix='leasemart-')}"


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
