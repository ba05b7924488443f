"""Run NumPy code over the text column of a DataFrame, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.llm.words import text_blocks


#: What Spark hands to Python at once; whole documents make its default of 10,000 rows very large.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in pieces of about half a megabyte of text; a longer text stands alone."""
    for batch in batches:
        for start, length in text_blocks(batch.column(column)):
            yield batch.slice(start, length)


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches, which bounds the memory that a task and its Python process take for texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_blocks(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], dict | None], schema: str
) -> DataFrame:
    """``function`` turns each block of rows into columns (name to array) of ``schema``; None adds no rows.

    Lowers the session's Arrow batches to BATCH_ROWS and BATCH_BYTES.
    """
    bound_batches(df.sparkSession)
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column):
            columns = function(block)
            if columns is not None:
                yield pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in names], names=names)

    return df.mapInArrow(run, schema)
