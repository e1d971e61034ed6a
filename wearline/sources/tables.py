"""Parquet table reads with declared schemas, and stacking of separate deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``; known tables use their declared schema.

    A declared schema means no footer-based inference and a stable column order;
    Catalyst still prunes columns and pushes filters into the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stack_deliveries(deliveries: list[DataFrame], schema: StructType) -> DataFrame:
    """All rows of separately delivered tables, matched to the declared columns by name.

    Columns may stand in any order; one that a delivery lacks is null on its rows, one that is not
    declared is left out. Nothing is cleaned or dropped: repeats and corrections stay.
    """
    if not deliveries:
        raise ValueError("no deliveries to stack")

    def conformed(table: DataFrame) -> DataFrame:
        held = {c.lower() for c in table.columns}
        return table.select(
            *[(F.col(f.name) if f.name.lower() in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        )

    return reduce(DataFrame.union, map(conformed, deliveries))
