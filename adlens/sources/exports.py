"""Report and profile exports: SQL tables, CSV, JSON and bulk-load text.

Every writer targets a folder that must not exist yet, adds a version to a report,
or appends to a SQL table; nothing already stored is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.operators.profiles import bulk_lines
from adlens.sources.tables import latest_version_path, next_version_path

CSV = {"header": "false", "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false"}


def export_report_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       string_type: str = "VARCHAR(1024)") -> None:
    """Append a report to a SQL table through JDBC (created if absent).

    String columns are declared with ``string_type`` so databases that would
    otherwise store text as large objects can still filter on them.
    """
    props = dict(properties or {})
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    writer = df.write.mode("append")
    if strings:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{s} {string_type}" for s in strings))
    writer.jdbc(url, table, properties=props)


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def export_report_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated lines; counts stay integers and texts keep
    their spaces, quotes and line breaks.  A missing text is ``\\N``."""
    df.write.mode("errorifexists").options(**CSV).csv(path)


def read_report_csv(spark, path: str, schema) -> DataFrame:
    """A report written by ``export_report_csv``."""
    return spark.read.schema(schema).options(**CSV, multiLine="true").csv(path)


def export_report_json(df: DataFrame, root: str) -> str:
    """JSON lines as the report's new version under ``root``, which takes the
    place of the one before; returns the version's folder."""
    path = next_version_path(df.sparkSession, root)
    df.write.mode("errorifexists").json(path)
    return path


def read_report_json(spark, root: str, schema) -> DataFrame:
    """The current version of a report written by ``export_report_json``."""
    return spark.read.schema(schema).json(latest_version_path(spark, root))


def write_bulk_documents(docs: DataFrame, path: str) -> None:
    """Newline-delimited bulk-load text: an action line and a document line
    per profile, the document id being the profile id."""
    bulk_lines(docs).write.mode("errorifexists").text(path)


def read_bulk_documents(spark, path: str) -> DataFrame:
    """The bulk-load text's lines, column ``value``."""
    return spark.read.text(path)


def append_to_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Append a report to the session catalog's SQL table ``name``; returns the
    table.  On first use it is created, stored at ``path``."""
    writer = df.write.mode("append").format("parquet")
    if not df.sparkSession.catalog.tableExists(name):
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
