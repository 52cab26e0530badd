"""Tab-separated UTF-16 text exports with a header line, the hand-off format of warehouse extracts.

Fields may hold tabs, quotes and line breaks, so the reader parses quoted multi-line records; a declared schema avoids an
inference pass over the whole export. A null is written as ``\\N`` and an empty text as ``""``. A text that starts with a
backslash gets one more in front, so that none can be taken for a null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_OPTIONS = {
    "sep": "\t", "header": "true", "encoding": "UTF-16", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def write_tsv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated UTF-16 text with a header line, in place of an earlier export."""
    marked = _with_texts(df, lambda c: F.concat(F.lit("\\"), c))
    marked.write.mode("overwrite").options(**EXPORT_OPTIONS, emptyValue='""').csv(path)


def read_tsv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such an export back, every value as it was."""
    marked = spark.read.options(**EXPORT_OPTIONS, emptyValue="", multiLine="true", maxCharsPerColumn="-1").schema(schema).csv(path)
    return _with_texts(marked, lambda c: F.substring(c, 2, 2**31 - 1))
