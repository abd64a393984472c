"""Metadata operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder returned by ``find``."""

    name: str
    path: str


def child(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _hadoop_fs_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, target = _resolve(spark, path)
    return fs.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, target = _resolve(spark, path)
    return fs.exists(target)


def find(spark: SparkSession, folder: str, pattern: str = "*") -> list[Entry]:
    """List the entries directly inside ``folder`` whose names match a glob, sorted by name."""
    fs, target = _resolve(spark, folder)
    if not fs.exists(target):
        return []
    matches = fs.listStatus(target, _hadoop_fs_class(spark, "GlobFilter")(pattern))
    names = sorted(status.getPath().getName() for status in matches)
    return [Entry(name, child(folder, name)) for name in names]


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the path, size and modification time of files under ``paths`` without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).select("path", "length", "modificationTime")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, target = _resolve(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, folder = _resolve(spark, path)
    fs.mkdirs(folder)


class TemporaryFolder:
    """A new subfolder of ``parent``, deleted by application exit. ``parent`` is never deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = child(parent, f"stage-{uuid4().hex}")
        self._system, self._made = _resolve(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def keep(self) -> None:
        """Cancel deletion on application exit. The folder can still be removed explicitly."""
        self._system.cancelDeleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        recursive = True
        if self._system.delete(self._made, recursive):
            self._system.cancelDeleteOnExit(self._made)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a fully written file or folder to ``path``, failing if it already exists."""
    fs, source = _resolve(spark, draft)
    _, target = _resolve(spark, qualify_path(spark, path))
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} was created by another writer")


def move_entries(
    spark: SparkSession, source: str, target: str, names: Iterable[str]
) -> None:
    """Move the named entries from ``source`` to ``target``, failing if one already exists there."""
    fs, target_folder = _resolve(spark, target)
    fs.mkdirs(target_folder)
    path_class = _hadoop_fs_class(spark, "Path")
    for name in names:
        source_path = path_class(child(source, name))
        target_path = path_class(child(target, name))
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(
                f"{child(target, name)} was created by another writer"
            )


def _temp_sibling_path(spark: SparkSession, target: Any) -> Any:
    return _hadoop_fs_class(spark, "Path")(target.getParent(), f"_draft-{uuid4().hex}")


def _rename_with_overwrite(spark: SparkSession, draft: Any, target: Any) -> None:
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    conf = spark._jsc.hadoopConfiguration()
    context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        target.toUri(), conf
    )
    context.rename(draft, target, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file."""
    fs, target = _resolve(spark, qualify_path(spark, path))
    temp_path = _temp_sibling_path(spark, target)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename_with_overwrite(spark, temp_path, target)


def copy_file(spark: SparkSession, source: str, path: str) -> None:
    """Atomically copy a small file to ``path``, overwriting any existing file."""
    src_fs, src_path = _resolve(spark, source)
    fs, target = _resolve(spark, qualify_path(spark, path))
    if fs.exists(target) and fs.getFileStatus(target).isDirectory():
        raise IsADirectoryError(f"{path} is a folder, not a file")
    conf = spark._jsc.hadoopConfiguration()
    temp_path = _temp_sibling_path(spark, target)
    delete_source = False
    _hadoop_fs_class(spark, "FileUtil").copy(
        src_fs, src_path, fs, temp_path, delete_source, conf
    )
    _rename_with_overwrite(spark, temp_path, target)
