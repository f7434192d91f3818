"""Min-max scaling with explicit bounds, so training and test data are scaled consistently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.numbers import present
from matchflow.schemas import DOUBLE, INT, STRING, build_schema
from matchflow.sources.tables import read_parquet, create_small_dataframe, write_parquet

_SCALER_SCHEMA = build_schema(feature=STRING, feature_no=INT, low=DOUBLE, high=DOUBLE)


class Bounds(dict[str, tuple[float | None, float | None]]):
    """The minimum and maximum of each column; both are None if the column has no values."""

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Bounds":
        """Compute each column's minimum and maximum in one aggregation."""
        if not columns:
            return cls()
        values_df = df.select(*(present(name).alias(name) for name in columns))
        bounds_df = values_df.selectExpr(
            *(f"array(min(`{name}`), max(`{name}`))" for name in columns)
        )
        return cls(zip(columns, map(tuple, bounds_df.first())))

    def scale(self, df: DataFrame) -> DataFrame:
        """Map each column's bounds to 0 and 1, without clipping. Constant columns map to 0."""
        return df.withColumns({name: self._scaled(name) for name in self})

    def unscaled(self, name: str) -> Column:
        """Return an expression that restores a scaled column's original values."""
        low, high = self[name]
        return (
            F.lit(None).cast(DOUBLE)
            if low is None
            else F.col(name) * (high - low) + low
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bounds to Parquet with one row per column."""
        rows = [
            (name, position, *bounds)
            for position, (name, bounds) in enumerate(self.items(), 1)
        ]
        write_parquet(
            create_small_dataframe(spark, rows, _SCALER_SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bounds":
        """Load bounds written by :meth:`save`."""
        rows = sorted(
            read_parquet(spark, path, _SCALER_SCHEMA).collect(),
            key=lambda row: row.feature_no,
        )
        return cls({row.feature: (row.low, row.high) for row in rows})

    def _scaled(self, name: str) -> Column:
        low, high = self[name]
        if low is None:
            return F.lit(None).cast(DOUBLE)
        return F.expr(
            f"(`{name}` - {low!r}D) / {high - low!r}D" if high > low else "0D"
        )
