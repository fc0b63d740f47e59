"""File helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

import time
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as a Spark reader or writer would resolve it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def _iter_visible_names(spark: SparkSession, directory: str) -> Iterator[str]:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            yield name


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted entry names, excluding the hidden files that Spark skips.

    The list is empty if the directory doesn't exist.
    """
    return sorted(_iter_visible_names(spark, directory))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern such as ``raw/2025-*.csv``."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def find_any_path(spark: SparkSession, directory: str) -> str | None:
    """Return any non-hidden entry's path, or ``None`` if the directory is missing or has none."""
    return next(
        (f"{directory}/{name}" for name in _iter_visible_names(spark, directory)), None
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def set_sequential_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set modification times one second apart, up to now, if the file system supports it."""
    for mtime_seconds, path in enumerate(paths, start=int(time.time()) - len(paths)):
        fs, hadoop_path = get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, mtime_seconds * 1000, -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def iter_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield a file's LF-delimited lines, decompressing the file if needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    reader = hadoop.util.LineReader(stream, b"\n")
    line = hadoop.io.Text()
    try:
        while reader.readLine(line):
            yield line.toString()
    finally:
        reader.close()
