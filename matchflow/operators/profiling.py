"""Column summary statistics and distributions. NaN is treated as missing throughout."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matchflow.functions.numbers import bin_index, percentage, present
from matchflow.operators.groups import Groups
from matchflow.operators.partitioning import repartition_if_small
from matchflow.operators.scaling import Bounds
from matchflow.sources.workspace import materialize

BINS = 20
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``match_id``."""
    return df.orderBy("match_id").limit(num_rows)


def _select_values(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    return repartition_if_small(
        df.select(*passthrough_cols, *(present(name).alias(name) for name in columns))
    )


def profile_columns(df: DataFrame, summary_cols: Collection[str]) -> DataFrame:
    """Return each column's type and null counts, plus mean, min and max for ``summary_cols``."""
    numeric_cols = get_numeric_columns(df)
    values_df = df.withColumns({name: present(name) for name in numeric_cols})
    profile_exprs = []
    for position, (name, data_type) in enumerate(df.dtypes, 1):
        value = f"`{name}`" if name in summary_cols else "double(NULL)"
        profile_exprs.append(
            f"""struct('{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
                count(*) AS row_count, count(*) - count(`{name}`) AS nulls,
                count(`{name}`) AS non_nulls, avg({value}) AS mean,
                min({value}) AS min_value, max({value}) AS max_value)"""
        )
    return values_df.selectExpr(f"array({', '.join(profile_exprs)}) AS lines").select(
        F.inline("lines")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per column.

    One scan reduces the input to a count per distinct value. Cumulative sums of those counts
    then give each value's rank within its column, so no task ever holds an entire column.
    """
    long_df = _select_values(df, columns).unpivot(
        [], list(columns), "column_name", "value"
    )
    counts_df = materialize(long_df.dropna().groupBy("column_name", "value").count())
    moments_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(count) AS value_count"),
        F.expr("sum(value * count) / sum(count) AS mean"),
    )
    ordered_groups = Groups.of(counts_df, ["column_name"]).ordered_by("value")
    cumulative_df = (
        ordered_groups.with_columns({"seen": "count"})
        .running({"seen": "sum(seen)"})
        .rows
    )

    def interpolate_quantile(quantile: float) -> Column:
        position = f"{quantile}D * (value_count - 1)"
        lower = f"min(if(seen > floor({position}), value, NULL))"
        upper = f"min(if(seen > ceil({position}), value, NULL))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )

    # Moments and summaries have one row per column, so both are safe to broadcast.
    summaries_df = (
        cumulative_df.join(F.broadcast(moments_df), "column_name")
        .groupBy(*moments_df.columns)
        .agg(
            F.expr(
                "sqrt(try_divide(sum(count * pow(value - mean, 2)), value_count - 1)) std_dev"
            ),
            F.min("value").alias("min_value"),
            *(
                interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return names_df.join(F.broadcast(summaries_df), "column_name", "left").fillna(
        {"value_count": 0}
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: str, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles per group and column using mergeable, bounded-size sketches.

    Each is an actual column value whose rank is off by at most ``relative_error`` times the count.
    """
    quantiles = ", ".join(map(str, QUARTILES.values()))
    sketch_exprs = ", ".join(
        f"""struct('{name}' AS feature, count(`{name}`) AS value_count,
            percentile_approx(`{name}`, array({quantiles}), {round(1 / relative_error)}) AS quartiles)"""
        for name in columns
    )
    sketches_df = (
        _select_values(df, columns, by)
        .groupBy(by)
        .agg(F.expr(f"array({sketch_exprs}) AS sketches"))
    )
    return sketches_df.select(by, F.inline("sketches")).select(
        by,
        "feature",
        "value_count",
        *(
            F.get("quartiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
    )


def class_shares(
    df: DataFrame, columns: Sequence[str], decimal_places: int = 2
) -> DataFrame:
    """Return each category's count and its percentage of the column's non-null values."""
    long_df = df.unpivot([], list(columns), "column_name", "class_value").dropna()
    counts_df = long_df.groupBy("column_name", "class_value").agg(
        F.count("*").alias("row_count")
    )
    total = F.sum("row_count").over(Window.partitionBy("column_name"))
    return counts_df.withColumn(
        "share_pct", percentage(F.col("row_count"), total, decimal_places)
    )


def _assign_bins(df: DataFrame, bounds: Bounds, bins: int) -> DataFrame:
    bin_exprs = {
        name: bin_index(present(name), low, high, bins)
        for name, (low, high) in bounds.items()
    }
    return df.select(*(expr.alias(name) for name, expr in bin_exprs.items()))


def _count_cells(
    binned_df: DataFrame, cell_exprs: Sequence[str], cell_schema: str
) -> DataFrame:
    """Count rows per histogram cell. Each row maps to one cell per entry in ``cell_exprs``."""
    long_df = binned_df.selectExpr(
        f"inline(cast(array({', '.join(cell_exprs)}) AS array<struct<{cell_schema}>>))"
    )
    return (
        long_df.dropna().groupBy(*long_df.columns).agg(F.count("*").alias("row_count"))
    )


def _literal_array_get(
    values: Sequence[str | float | None], index_col: str, element_type: str
) -> Column:
    return F.get(F.lit(list(values)).cast(f"array<{element_type}>"), index_col)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Count rows in equal-width bins between each column's min and max, omitting empty bins."""
    bounds = Bounds.fit(df, columns)
    cell_exprs = [
        f"struct({index} AS place, `{name}` AS bin_no)"
        for index, name in enumerate(columns)
    ]
    counts_df = _count_cells(
        _assign_bins(df, bounds, bins), cell_exprs, "place: int, bin_no: int"
    )
    low = _literal_array_get([low for low, _ in bounds.values()], "place", "double")
    high = _literal_array_get([high for _, high in bounds.values()], "place", "double")
    bin_no = F.col("bin_no")
    return counts_df.select(
        _literal_array_get(columns, "place", "string").alias("feature"),
        bin_no,
        (low + (high - low) * bin_no / bins).alias("bin_low"),
        (low + (high - low) * (bin_no + 1) / bins).alias("bin_high"),
        "row_count",
    )


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram for every pair of columns, for use in a pair plot."""
    names = sorted(columns)
    cell_exprs = [
        f"struct({a} AS a, {b} AS b, `{names[a]}` AS bin_a, `{names[b]}` AS bin_b)"
        for a, b in combinations(range(len(names)), 2)
    ]
    binned_df = repartition_if_small(_assign_bins(df, Bounds.fit(df, names), bins))
    return _count_cells(
        binned_df, cell_exprs, "a: int, b: int, bin_a: int, bin_b: int"
    ).select(
        _literal_array_get(names, "a", "string").alias("feature_a"),
        _literal_array_get(names, "b", "string").alias("feature_b"),
        "bin_a",
        "bin_b",
        "row_count",
    )
