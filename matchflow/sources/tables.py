"""Parquet table I/O. Reads always use an explicit schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.schemas import TABLES
from matchflow.sources.filesystem import list_committed_folders, has_data_files, is_file

# Feature tables are mostly doubles with few significant bits, which Snappy compresses poorly.
FEATURE_CODEC = "zstd"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, raising ``FileNotFoundError`` if there are no data files."""
    if not has_data_files(spark, path):
        raise FileNotFoundError(f"There are no data files at {path}.")
    return spark.read.schema(schema).parquet(path)


def compute_files_digest(spark: SparkSession, path: str) -> str:
    """Hash a table's file paths, sizes and modification times without reading the contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return "{} files, {}".format(
        *files.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in :data:`matchflow.schemas.TABLES` from a data folder."""
    return read_parquet(spark, get_table_path(data_dir, table_name), TABLES[table_name])


def read_committed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet folders under ``path``, skipping uncommitted writes."""
    folders = [f"{path}/{name}" for name in list_committed_folders(spark, path)]
    return spark.read.schema(schema).parquet(*folders)


def write_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.options(**options).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a growing Parquet folder, or a single file, as a stream."""
    if is_file(spark, path):
        # The file source only accepts folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as coefficients."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
