"""Helpers shared by the corpus operators: word rules, Arrow row access and steps written once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey.session import run_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: Stands for a missing document id where ids are compared: later than every real id.
NO_ID = 2**63 - 1


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null, empty or blank text."""
    return F.filter(F.split(text, SPACE_RUN), lambda w: w != "")


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one value at a time, so that only one long text is unpacked at once."""
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder.

    A step that several later steps read is computed once, and its files outlive the executors.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
