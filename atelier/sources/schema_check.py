"""Checking raw feeds against their declared columns before a load.

Found types come from the footer of every file (no data is read for them), since a column
that one file lacks would be read as NULL; NULL counts and row counts come from one
aggregation pass per table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.sources.tables import table_path


class FeedSchemaError(ValueError):
    """A declared feed column is missing or has another type."""


def found_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The schema of each file of a table; footers are read by several threads at a time."""
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(lambda file: spark.read.parquet(file).schema, files or [path]))


PROFILE_SCHEMA = (
    "table_name string, column_name string, declared_type string, found_type string, "
    "matches boolean, null_count bigint, row_count bigint"
)


def _table_profile(spark: SparkSession, table: str, path: str) -> list[tuple]:
    """Profile rows of one feed table; the counting is one Spark aggregation pass."""
    raw = spark.read.parquet(path)
    declared = {f.name: f.dataType.simpleString() for f in schemas.FEED_SCHEMAS[table].fields}
    found = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    # One aggregate row per table, bounded by the number of columns.
    stats = raw.agg(
        F.count(F.lit(1)).alias("_row_count"),
        *[F.count_if(F.col(f"`{n}`").isNull()).alias(f"_nulls_{i}") for i, n in enumerate(found)],
    ).first()
    null_counts = {n: stats[f"_nulls_{i}"] for i, n in enumerate(found)}
    names = list(declared) + [n for n in found if n not in declared]
    return [
        (
            table,
            n,
            declared.get(n),
            found.get(n),
            declared.get(n) is not None and declared.get(n) == found.get(n),
            null_counts.get(n),
            stats["_row_count"],
        )
        for n in names
    ]


def feed_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed table and column over declared and found columns, with NULL counts."""
    rows = [row for t in schemas.FEED_TABLES for row in _table_profile(spark, t, table_path(folder, t))]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def schema_mismatches(spark: SparkSession, folder: str) -> list[str]:
    """Declared feed columns that are missing or of another type (footer metadata only)."""
    problems = []
    for table in schemas.FEED_TABLES:
        for schema in found_schemas(spark, table_path(folder, table)):
            found = {f.name: f.dataType for f in schema.fields}
            for field in schemas.FEED_SCHEMAS[table].fields:
                if field.name not in found:
                    problems.append(f"{table}.{field.name} is missing")
                elif found[field.name] != field.dataType:
                    problems.append(
                        f"{table}.{field.name} is {found[field.name].simpleString()}, "
                        f"declared {field.dataType.simpleString()}"
                    )
    return list(dict.fromkeys(problems))


def require_declared_schemas(spark: SparkSession, folder: str) -> None:
    """Stop a load when a declared feed column is missing or of another type."""
    problems = schema_mismatches(spark, folder)
    if problems:
        raise FeedSchemaError("; ".join(problems))
