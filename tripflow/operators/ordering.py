"""Time-ordered operations that avoid sorting an entire series in a single task.

Rows are partitioned into time blocks and sorted within each block. The cross-block step then
processes only a few rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, window_index


def with_row_number(
    df: DataFrame, time_col: str, name: str, block_seconds: int = DAY
) -> DataFrame:
    """Add a 1-based row number ordered by ``time_col``, whose values must be unique."""
    blocked = df.withColumn("block", window_index(time_col, block_seconds))
    rows_before = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    offsets = (
        blocked.groupBy("block")
        .count()
        .select("block", rows_before.alias("rows_before"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(time_col)
    )
    row_number = F.col("rows_before") + block_row_number
    return blocked.join(offsets, "block").select(*df.columns, row_number.alias(name))


def with_next_values(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    count: int = 1,
    block_seconds: int = DAY,
) -> DataFrame:
    """Add ``following``: the next ``count`` non-null ``value_col`` values in each ``keys`` group.

    The lookahead is unbounded in time. ``order_by`` must start with a timestamp column and
    uniquely order the rows within each group.
    """

    def lead_values(window: WindowSpec) -> Column:
        leads = (
            F.expr(f"lead({value_col}, {i + 1}) IGNORE NULLS") for i in range(count)
        )
        return F.array(*(lead.over(window) for lead in leads))

    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    blocked = df.withColumn(
        "block", window_index(order_by[0], block_seconds)
    ).withColumns(
        {
            "in_block": lead_values(block_window),
            "opens_block": F.isnotnull(value_col)
            & (F.count(value_col).over(block_window) <= count),
            "ends_block": F.lead("block").over(block_window).isNull(),
        }
    )
    after_block = (
        blocked.filter("opens_block OR ends_block")
        .withColumn(
            "after_block", lead_values(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter("ends_block")
        .select(*keys, "block", "after_block")
    )
    following = F.slice(F.array_compact(F.concat("in_block", "after_block")), 1, count)
    joined = blocked.join(after_block, [*keys, "block"])
    return joined.select(*df.columns, following.alias("following"))
