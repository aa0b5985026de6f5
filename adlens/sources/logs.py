"""Reading the landed log and the raw delimited log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import parse_double, parse_long
from adlens.schema import (DAY, DELIMITED_FIELDS, DELIMITED_SCHEMA,
                           LANDED_LOG_SCHEMA, LOG_FIELDS, NULLABLE_STRINGS)

N_FIELDS = len(DELIMITED_FIELDS)


def read_landed_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the landed bid log with its fixed schema (never inferred).

    ``fmt`` is ``parquet`` for landed Parquet or ``json`` for line-delimited
    JSON folders partitioned as ``log_day=YYYY-MM-DD``.
    """
    reader = spark.read.schema(LANDED_LOG_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def fill_log_defaults(df: DataFrame) -> DataFrame:
    """Missing strings become '', missing numbers 0, except the strings named
    in ``NULLABLE_STRINGS``; the column order and types are kept."""
    cols: list[Column] = []
    for name, typ in LOG_FIELDS:
        c = F.col(name)
        if typ == "string":
            cols.append(c if name in NULLABLE_STRINGS else F.coalesce(c, F.lit("")).alias(name))
        elif typ == "bigint":
            cols.append(F.coalesce(c, F.lit(0).cast("bigint")).alias(name))
        else:
            cols.append(F.coalesce(c, F.lit(0.0)).alias(name))
    rest = [F.col(c) for c in df.columns if c not in {n for n, _ in LOG_FIELDS}]
    return df.select(*cols, *rest)


def ingest_json_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The landed log with empty defaults: one row per landed record."""
    return fill_log_defaults(read_landed_log(spark, path, fmt))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines (``line``) of all text files at ``path``.

    Files may be plain or compressed, bzip2 included, in any mixture; the
    ending of a file's name tells.  Large bzip2 files are read by several tasks.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_ordered_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """The lines of one text file with ``line_no``, which sorts as they stand in the file."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return spark.read.text(path).select(place.alias("line_no"), F.col("value").alias(column))


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def parse_delimited_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Type the 85-field comma-separated log.

    Every comma separates (no quoting) and trailing empty fields count.  Lines
    with fewer than 85 fields are dropped (see ``reject_delimited_lines``);
    fields after the 85th are ignored.  Bad integers become 0, bad doubles 0.0.
    """
    parts = lines.select(_fields(F.col(col)).alias("_f")).where(F.size("_f") >= N_FIELDS)
    out = []
    for i, (name, typ) in enumerate(DELIMITED_FIELDS):
        raw = F.col("_f").getItem(i)
        if typ == "bigint":
            out.append(parse_long(raw).alias(name))
        elif typ == "double":
            out.append(parse_double(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return parts.select(*out)


def reject_delimited_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines the parser drops, with their comma-separated field counts."""
    return (lines.select(F.col(col).alias("line"), F.size(_fields(F.col(col))).cast("bigint").alias("fields"))
            .where(F.col("fields") < N_FIELDS))


def write_partitioned_log(log: DataFrame, path: str, codec: str = "snappy",
                          keys: tuple[str, ...] = ("provincename", "cityname")) -> str:
    """Write the typed log as Parquet partitioned by province then city.

    The rows of a city come together first, so each task writes few folders,
    and a hot city is split over several tasks.  The
    target must be a new folder; nothing is replaced.
    """
    from adlens.sources.tables import clustered
    (clustered(log, list(keys))
        .write.mode("errorifexists")
        .option("compression", codec)
        .partitionBy(*keys)
        .parquet(path))
    return path


def scan_partitioned_log(spark: SparkSession, path: str, where: Column | None = None,
                         keys: tuple[str, ...] = ("provincename", "cityname")) -> DataFrame:
    """Read the partitioned log with its schema, partition values as text.

    An empty partition value is stored as the default partition and reads back
    NULL; it is restored to ''.  Filters on the keys prune folders.
    """
    df = spark.read.schema(DELIMITED_SCHEMA).parquet(path)
    df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in keys else F.col(c)
                     for c in DELIMITED_SCHEMA.fieldNames()])
    return df.where(where) if where is not None else df
