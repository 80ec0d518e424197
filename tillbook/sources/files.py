"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from urllib.parse import unquote
from uuid import uuid4
from zlib import crc32

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by `make_temporary_folder` now. Other paths are ignored."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return a path's size, file count and modification time, or [] if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    summary = fs.getContentSummary(hadoop_path)
    modified_at = max(
        (s.getModificationTime() for s in fs.listStatus(hadoop_path)), default=0
    )
    return [summary.getLength(), summary.getFileCount(), modified_at]


def estimate_size(spark: SparkSession, uris: Sequence[str], asked: int = 100) -> float:
    """Estimate the files' total size in bytes from a sample of at most `asked` files."""
    sampled_uris = sorted(uris, key=lambda uri: crc32(uri.encode()))[:asked]
    resolved_paths = (
        _get_filesystem_and_path(spark, unquote(uri)) for uri in sampled_uris
    )
    sizes = [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]
    return sum(sizes) * len(uris) / max(len(sizes), 1)


def reveal(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging path `draft` to its final `path`, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_get_filesystem_and_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename each source to its target in order, rolling back on failure. Targets must not exist."""
    with ExitStack() as rollback:
        for source, target in moves:
            reveal(spark, source, target)
            rollback.callback(reveal, spark, target, source)
        rollback.pop_all()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically, so that readers never see a partial write."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    reveal(spark, staging_path, path)
