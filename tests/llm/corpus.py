"""Build small corpora for tests. All texts, addresses and credentials here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
# Column names that operators use internally.
_INTERNAL_COLUMN_NAMES = """
    id row tile group root node key count weight digest payload parts copy rank first a.b
""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct))
    ).coalesce(3)


def make_df_with_ids(
    spark: SparkSession, texts: Iterable[str | None], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    return table(spark, schema, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        dict.fromkeys([*_INTERNAL_COLUMN_NAMES, *names], lit("clash"))
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in _INTERNAL_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert distinct_rows == [("clash",) * len(_INTERNAL_COLUMN_NAMES)]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random synthetic words. Shorter words repeat more often."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.randrange(10**9)}"
    return edited_words
