"""File and folder helpers for any Hadoop file system that Spark is configured to use."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI, which resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    file_system, source = _resolve(spark, path)
    _, destination = _resolve(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"{path} cannot be moved to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths created by the current run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
