"""Control Spark's whole-stage code generation boundaries."""

from pyspark.sql import DataFrame

_NO_LIMIT = 2**31 - 1


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Spark fuses adjacent operators into one Java method. Methods over 8 kB are not JIT-compiled
    and run about ten times slower. A no-op coalesce ends the codegen stage without a shuffle.
    """
    return df.coalesce(_NO_LIMIT)
