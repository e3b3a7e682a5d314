"""File sources and sinks: CSV tables, the item-pool JSON export and the progress log.

All of them are Spark readers and writers on folders, so they work the same on
a local disk and on a cluster file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlens.session import path_exists
from learnlens.sources.tables import ITEM_BANK

# Text tokens that tabular tools commonly read as a missing value.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>"]

# The twelve fields of an item record in the JSON export (pool order is a column).
ITEM_POOL_FIELDS = ["item_id", "competency_id", "sub_competency", "difficulty_band",
                    "bloom_level", "item_type", "exposure_cap", "a", "b", "c", "calibrated",
                    "response_count"]

PROGRESS_COLUMNS = ["question", "selected_answer", "correct_answer", "result", "topic",
                    "difficulty"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header; cells equal to a common missing-value token become null.

    With a schema the columns are typed by it; otherwise every column is text,
    and typing is left to the caller (no inference pass over the data).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
        raw = reader.schema(text_schema).csv(path)
        cols = []
        for field in schema:
            c = F.when(F.trim(F.col(field.name)).isin(*NULL_TOKENS), F.lit(None)).otherwise(
                F.col(field.name))
            cols.append(c.cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    raw = reader.csv(path)
    return raw.select(*[F.when(F.trim(F.col(c)).isin(*NULL_TOKENS), F.lit(None))
                        .otherwise(F.col(c)).alias(c) for c in raw.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV table folder, with a header and no index column."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_item_pool_json(items: DataFrame, path: str) -> None:
    """Export the pool as JSON Lines, one object per item with its twelve fields."""
    items.select(*ITEM_POOL_FIELDS).write.mode("overwrite").json(path)


def read_item_pool_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read an item pool export (JSON Lines, or one JSON array when ``multi_line``)."""
    schema = T.StructType([f for f in ITEM_BANK if f.name in ITEM_POOL_FIELDS])
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def append_progress(graded: DataFrame, path: str, key_columns: list[str]) -> None:
    """Append graded rows to the progress log folder, keeping repeats.

    The header line is written once, in a file of its own, when the log is created.
    """
    columns = [*PROGRESS_COLUMNS, *key_columns]
    spark = graded.sparkSession
    if not path_exists(spark, path):
        header = spark.range(1).select(*[F.lit(c).alias(c) for c in columns])
        header.coalesce(1).write.option("header", False).csv(path)
    graded.select(*columns).write.mode("append").option("header", False).option("escape", '"').csv(path)


def read_progress(spark: SparkSession, path: str,
                  key_columns: dict[str, T.DataType | str]) -> DataFrame:
    """Read the progress log; ``key_columns`` maps each key column to its type."""
    def ddl(t):
        return t if isinstance(t, str) else t.simpleString()
    fields = [f"`{c}` string" for c in PROGRESS_COLUMNS]
    fields += [f"`{c}` {ddl(t)}" for c, t in key_columns.items()]
    rows = (spark.read.option("header", False).option("escape", '"').option("multiLine", True)
            .schema(", ".join(fields)).csv(path))
    first = PROGRESS_COLUMNS[0]
    return rows.where(~F.col(first).eqNullSafe(F.lit(first)))  # the header line
