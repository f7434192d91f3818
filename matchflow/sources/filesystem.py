"""File operations that use the Hadoop FileSystem API to support any path Spark can read."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_SUCCESS"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves the path to."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def has_files_with_suffix(spark: SparkSession, path: str, suffix: str) -> bool:
    """Return whether the path is a file with the suffix, or a folder containing such files."""
    filesystem, pattern = _get_filesystem_and_path(spark, f"{path}/*{suffix}")
    return (
        path.endswith(suffix)
        if is_file(spark, path)
        else bool(filesystem.globStatus(pattern))
    )


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether Spark would find data files at the path, which may be a glob pattern."""
    filesystem, pattern = _get_filesystem_and_path(spark, path)
    for match in filesystem.globStatus(pattern) or []:
        entries = filesystem.listStatusIterator(match.getPath())
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            uri = entry.getPath().toString()
            is_data_file = entry.isFile() and not name.startswith(("_", "."))
            if is_data_file or (
                entry.isDirectory() and "=" in name and has_data_files(spark, uri)
            ):
                return True
    return False


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed write."""
    return is_file(spark, f"{path}/{_COMMIT_MARKER}")


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the committed folders directly under ``path``."""
    filesystem, pattern = _get_filesystem_and_path(spark, f"{path}/*/{_COMMIT_MARKER}")
    markers = filesystem.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def create_temp_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit; return a callback to delete it early."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        filesystem.cancelDeleteOnExit(hadoop_path)
        filesystem.delete(hadoop_path, True)

    return cleanup


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame, preserving partitioning and order, and delete the files on exit."""
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    filesystem, hadoop_path = _get_filesystem_and_path(
        rows.sparkSession, checkpoint_path
    )
    try:
        yield checkpointed_df
    finally:
        filesystem.delete(hadoop_path, True)
