r"""CSV history exports.

Written with a header and no index column, and read back with the table's
explicit schema.  Quotes are doubled (RFC 4180) rather than backslash
escaped, white space is never trimmed, an empty string is written as
``""`` and a null as ``\N`` (the PostgreSQL COPY convention), so empty
strings and nulls stay apart.  Text that starts with a backslash gets a second
one, so that the text ``\N`` is no null, and text survives byte for byte.  Doubles
are written in shortest round-trip form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.schemas import HISTORY_SCHEMA

# How a null cell is written in the CSV files.
NULL_TEXT = "\\N"

# Text may hold line breaks, so a file is read by one task: about 40 MB.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TEXT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
}


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write the export in files of at most ``ROWS_PER_FILE`` lines."""
    texts = {f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
             for f in history.schema.fields if f.dataType.simpleString() == "string"}
    history.withColumns(texts).write.options(**_CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).mode("overwrite").csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(HISTORY_SCHEMA).options(**_CSV_OPTIONS, emptyValue="", mode="PERMISSIVE", multiLine="true").csv(path)
    texts = {f.name: F.when(F.col(f.name).startswith("\\"), F.substring(f.name, 2, 2**31 - 1)).otherwise(F.col(f.name))
             for f in HISTORY_SCHEMA.fields if f.dataType.simpleString() == "string"}
    return rows.withColumns(texts)
