"""Parameter grids for backtests that evaluate every combination in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ParameterGrid = Mapping[str, Sequence[int]]


def expand_parameter_grid(df: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Replicate pre-aggregated rows for every parameter combination in the grid."""
    for name, values in grid.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def fill_missing_combinations(totals: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Add a row of zeros for each parameter combination missing from ``totals``."""
    combinations = expand_parameter_grid(
        totals.sparkSession.range(1, numPartitions=1), grid
    ).drop("id")
    return combinations.join(totals, list(grid), "left").fillna(0)
