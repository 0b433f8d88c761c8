"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"
BATCH_BYTES = 8_000_000


def read_corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A corpus table with all of its columns, whatever extra ones it carries."""
    return spark.read.parquet(table_path(base, name))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def small_batches(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that each holds about ``size`` bytes, or a single row."""
    for batch in batches:
        step = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_rows(df: DataFrame, function: Callable[[dict], dict], schema: str | StructType | None = None, size: int = BATCH_BYTES) -> DataFrame:
    """Apply ``function``, from a dict of column lists to another, to Arrow batches of ``df`` of about ``size`` bytes.

    ``schema`` defaults to that of ``df``.  Rows stay in their partitions, so nothing
    is shuffled and a lost task is simply run again.
    """
    schema = df.schema if schema is None else schema
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size):
            yield pa.RecordBatch.from_pydict(function(batch.to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)
