"""Headed CSV tables: exact round trips of text columns.

Writer and reader agree on one encoding: fields holding a quote, comma,
newline or surrounding whitespace are quoted, quotes are doubled, NULL is an
empty unquoted field and the empty string a quoted empty field.  Values are
never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# An empty unquoted field reads as NULL and a quoted one as the empty string;
# no text is taken for NULL, since U+0000 can't stand alone in a written field.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0", "emptyValue": ""}

# Column names of the archived harvest files and ours, in file order.
ARCHIVE_TO_OURS = (
    ("description", "description"), ("subredditName", "name"), ("subscribers", "subscribers"),
    ("createdDate", "created"), ("ranking", "ranking"), ("growthDay", "growth_pct_day"),
    ("growthWeek", "growth_pct_week"), ("growthMonth", "growth_pct_month"),
    ("growthAbsoluteDay", "growth_abs_day"), ("growthAbsoluteWeek", "growth_abs_week"),
    ("growthAbsoluteMonth", "growth_abs_month"), ("subreddit_link", "external_link"),
)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV data set, replacing earlier output.

    Only text columns are written as they are; cast others first.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, columns, rename: dict | None = None) -> DataFrame:
    """Read a headed CSV with every listed column declared as a string, then
    rename columns (``{file name: our name}``)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "false").csv(path)
    for old, new in (rename or {}).items():
        if old != new:
            df = df.withColumnRenamed(old, new)
    return df
