"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matchflow.sources.filesystem import create_temp_folder
from matchflow.sources.tables import write_parquet

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="matchflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for output that outlives the application."""
    return f"{get_shared_folder(spark)}/matchflow/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table, deleted when the scope or application exits.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics, so it broadcasts the result only if it is small.
    """
    folder = new_output_path(rows.sparkSession, "scratch")
    cleanup = create_temp_folder(rows.sparkSession, folder)
    if scope := _scope.get():
        scope.callback(cleanup)
    return write_parquet(rows, f"{folder}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in the ``with`` block or decorated job when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
