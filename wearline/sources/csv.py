"""Headered CSV in and out, with declared schemas and a quarantine for rows that do not parse.

Writes quote fields holding the delimiter, quotes or line breaks; reads use
multi-line parsing so such text survives a round trip. Doubles are written in
their shortest exact form and timestamps with microseconds and UTC offset, so
reading back with the declared schema restores the values exactly. Null is an
empty field; an empty string is written quoted. Surrounding white space is kept
(Spark's CSV writer trims it by default).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.session import work_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
}
CORRUPT = "_corrupt_record"
# Quoted empty fields are read as this marker and turned back into "" (an unquoted empty field is null).
EMPTY_MARK = "\u0000empty\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name != CORRUPT
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as headered CSV files (one header per file), replacing earlier output at ``path``."""
    out = df.repartition(files) if files else df
    writer = (
        out.write.mode("overwrite")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    for k in ("header", "timestampFormat", "nanValue", "escape"):
        writer = writer.option(k, CSV_OPTIONS[k])
    writer.csv(path)


@dataclass
class CsvScan:
    """Typed rows, and the raw lines of rows whose fields did not parse."""

    table: DataFrame
    quarantine: DataFrame


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False, multi_line: bool = True) -> CsvScan:
    """Read headered CSV files: with the declared ``schema``, or with inferred types when ``infer``.

    With a schema, a row whose fields do not parse as the declared types goes to
    the quarantine (with its raw text) instead of the table.

    ``multi_line`` keeps line breaks inside quoted fields but reads each file in one task. Turn it
    off for tables without free text, whose large files then are read by many tasks.
    """
    reader = spark.read.option("emptyValue", EMPTY_MARK)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    reader = reader.option("multiLine", multi_line)
    if infer or schema is None:
        table = _restore_empty(reader.option("inferSchema", "true").csv(path))
        return CsvScan(table=table, quarantine=table.limit(0))
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    # The files are parsed once, into a table that both outputs read; Spark cannot query the
    # corrupt-record column of unparsed files on its own.
    raw = reader.schema(with_corrupt).option("columnNameOfCorruptRecord", CORRUPT).csv(path)
    parsed = f"{work_dir(spark, 'csv-rows')}/rows"
    raw.write.parquet(parsed)
    raw = spark.read.schema(with_corrupt).parquet(parsed)
    table = _restore_empty(raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT))
    quarantine = raw.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    return CsvScan(table=table, quarantine=quarantine)
