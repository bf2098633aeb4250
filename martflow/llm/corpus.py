"""Shared access to the corpus tables and small helpers for Arrow tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.stage import stage
from martflow.sources.tables import read_table

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_of(df: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the text, a missing text being empty; other columns go."""
    return df.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("text"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, stored so that rows keep their numbers."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def map_columns(df: DataFrame, schema: str, task: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Run ``task`` over the partitions of ``df``: column lists in, column lists out.

    ``task`` gets an iterator of batches (dicts of Python lists) and yields dicts of lists
    or arrays in the order of ``schema``. Integers keep their nulls, unlike with pandas.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in task(b.to_pydict() for b in batches):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
