import duckdb
import pytest

from matchflow.llm.frames import MAX_BROADCAST_ROWS_SETTING
from matchflow.llm.specs import get_reference_sql
from matchflow.llm.tables import SCHEMAS
from matchflow.operators.partitioning import MAX_GROUP_ROWS_SETTING


@pytest.fixture
def as_if_large(configure):
    """Disable size-based broadcasts and partition coalescing, and split even small groups."""
    configure(MAX_GROUP_ROWS_SETTING, 20)
    configure(MAX_BROADCAST_ROWS_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def by_sql():
    def run_reference_sql(name, folder):
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                if f"FROM {table}" in get_reference_sql(name):
                    connection.execute(
                        f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
                    )
            return connection.sql(get_reference_sql(name)).to_arrow_table()

    return run_reference_sql
