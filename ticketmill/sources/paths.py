"""File helpers built on the Hadoop FileSystem API, so that they work on every file system Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def join(root: str, *names: str) -> str:
    return "/".join([root.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    first_prefix, second_prefix = (
        join(qualified(spark, path), "") for path in (first, second)
    )
    return first_prefix.startswith(second_prefix) or second_prefix.startswith(
        first_prefix
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. Raises `FileNotFoundError` if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting. Raises `FileExistsError` if the target exists."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    return read_file(spark, path).decode()


def read_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and then rename it, so that readers never see a partial file."""
    temp_path = join(path.rpartition("/")[0], f".{uuid.uuid4().hex}")
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
