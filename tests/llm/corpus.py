"""Text and DataFrame builders for tests. All generated content is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " two  words\n",
    "ÉCOLE école Straße İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \u0301x",
    "no\u00a0break\u2003space\u0085next\u2028line\x1cgroup \u00a0 end",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 \x00 nul",
    "it's they'll WE'VE 'd 12345 3.14 a</w> <|endoftext|>x <|startoftext|> <|ENDOFTEXT|>",
    "trailing spaces   \n\n  and  \t tabs  ",
]
# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_NAMES = (
    "row doc digest node rank copies start end block epoch n_tokens ids votes kept removed count"
    " winner host payload first transcript a.b"
).split()

_SYLLABLES = "ka lo mi nu re sa ti vo ze ba de fi go hu ja".split()
_STOP_WORDS = "the of and to in a is".split()


def words(seed: int, count: int) -> list[str]:
    """Generate a seeded random mix of synthetic words and stop words."""
    rng = random.Random(seed)
    return [
        (
            "".join(rng.choices(_SYLLABLES, k=3))
            if rng.random() >= 0.35
            else rng.choice(_STOP_WORDS)
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int = 120) -> str:
    """Generate synthetic text with one sentence per line."""
    tokens = words(seed, count)
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def create_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def create_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(
        create_df(spark, records, "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(sql: str, data_dir: str, name: str) -> Counter:
    """Run a query against one table in DuckDB and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(sql).fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
