"""CSV files whose quoted fields may span lines, each read by many tasks.

A line break ends a record unless an odd number of quotes stands before it.  One pass
counts the quotes of each block of a file; carried forward from block to block, they tell which
blocks start inside a quoted field.  A second pass joins each block's lines into records.  The
few lines of a record that reaches into following blocks are looked up by the task that has its start.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: By escape character, everything but quotes that open or close a field; an escaped quote inside one counts twice or not at all.
NOT_A_QUOTE = {"\\": r'\\[\\"]|[^"]', '"': '[^"]'}


def _lines(spark: SparkSession, path: str, escape: str) -> DataFrame:
    """(file, start, line, odd): every line with its block's place in the file, and whether it opens or closes a field for good."""
    quotes = F.length(F.regexp_replace("value", NOT_A_QUOTE[escape], ""))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"),
        F.when(F.contains("value", F.lit('"')), quotes % 2).otherwise(0).alias("odd"),
    )


def _continued(lines: DataFrame) -> tuple[dict, dict]:
    """For each file and block, whether it starts inside a field, and the rest of the record that it leaves open, if any.

    Both are small: a flag for each block, and text for blocks that end inside a field only.
    """
    numbered = lines.withColumn("row", F.monotonically_increasing_id())
    blocks = numbered.groupBy("file", "start").agg(F.sum("odd").alias("odd"), F.min(F.when(F.col("odd") == 1, F.col("row"))).alias("closing"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    rows = blocks.withColumn("inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).collect()
    inside = {(r.file, r.start): r.inside for r in rows}
    if not any(inside.values()):
        return inside, {}
    entered = lines.sparkSession.createDataFrame([(r.file, r.start, r.closing) for r in rows if r.inside], "file string, start long, closing long")
    first = numbered.join(F.broadcast(entered), ["file", "start"]).where("closing is null or row <= closing")
    texts = first.groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("row", "line"))).alias("lines"))
    heads = {(r.file, r.start): r.text for r in texts.select("file", "start", F.array_join("lines.line", "\n").alias("text")).collect()}
    closed = {(r.file, r.start): r.closing is not None for r in rows}
    rests, following = {}, None
    for key in sorted(inside, reverse=True):
        if following and following[0] == key[0] and inside[following]:
            later = [] if closed[following] else rests.get(following, [])
            rests[key] = [heads[following], *later]
        following = key
    return inside, {key: "\n".join(texts) for key, texts in rests.items()}


class _Joiner:
    """Joins the lines of a task's blocks, in their order, into records."""

    def __init__(self, names: list[str], inside: dict, rests: dict):
        self.names, self.starts, self.rests = names, inside, rests
        self.block, self.inside, self.held, self.header = None, False, None, False

    def _checked(self, records: list[str]) -> list[str]:
        """``records`` without a file's header, which has to name the columns."""
        if self.header and records:
            self.header = False
            found = next(csv.reader([records[0].removeprefix("\ufeff").rstrip("\r")]), [])
            if [c.lower() for c in found] != [c.lower() for c in self.names]:
                raise ValueError(f"CSV header of {self.block[0]} names {found}, not {self.names}")
            return records[1:]
        return records

    def finish(self) -> list[str]:
        """The record that the last block left open."""
        held, self.held = self.held, None
        if held is None:
            return []
        rest = self.rests.get(self.block)
        return self._checked(["\n".join(held if rest is None else [*held, rest])])

    def enter(self, block: tuple[str, int]) -> list[str]:
        last = self.finish()
        if block not in self.starts:
            raise RuntimeError("the blocks of the files changed between two passes; set spark.sql.files.minPartitionNum to keep them")
        self.block, self.inside, self.header = block, self.starts[block], block[1] == 0
        return last

    def join(self, lines: pa.Array, odd: np.ndarray) -> Iterator[pa.Array]:
        """Records that end in these lines of the present block."""
        total = np.cumsum(odd) + self.inside
        before = np.append(int(self.inside), total[:-1]) % 2
        self.inside = bool(total[-1] % 2)
        starts = np.flatnonzero(before == 0)
        first = starts[0] if len(starts) else len(lines)
        if first and self.held is not None:
            self.held += lines[:first].to_pylist()
        if len(starts):
            if self.held is not None:
                yield pa.array(self._checked(["\n".join(self.held)]), pa.string())
            self.held = lines[starts[-1] :].to_pylist() if self.inside else None
            ends = np.append(starts, len(lines)) if not self.inside else starts
            if len(ends) > 1:
                groups = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)
                records = pc.binary_join(groups, "\n")
                if self.header:
                    self._checked(records[:1].to_pylist())
                    records = records[1:]
                yield records


def read_split_csv(spark: SparkSession, path: str, schema: str, escape: str = "\\") -> DataFrame:
    """CSV files with a header, whose quoted fields may span lines, read with a declared schema.

    The rows are those of Spark's own multi-line reader, which gives each file to one task.
    Quotes inside a field have to be escaped by a backslash, or doubled if ``escape`` is a quote.  Headers must name the schema's
    columns in its order.  The files are read once when this is called, and again by the returned frame.
    """
    names = StructType.fromDDL(schema).names
    lines = _lines(spark, path, escape)
    shared = spark.sparkContext.broadcast(_continued(lines))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joiner = _Joiner(names, *shared.value)
        for batch in batches:
            start, odd = batch["start"].to_numpy(), batch["odd"].to_numpy()
            file = pc.dictionary_encode(batch["file"]).indices.to_numpy()
            edges = np.flatnonzero((np.diff(start) != 0) | (np.diff(file) != 0)) + 1
            for low, high in zip([0, *edges], [*edges, batch.num_rows]):
                if low == high:
                    continue
                block = (batch["file"][int(low)].as_py(), int(start[low]))
                if block != joiner.block:
                    yield pa.record_batch([pa.array(joiner.enter(block), pa.string())], ["record"])
                for found in joiner.join(batch["line"][int(low) : int(high)], odd[low:high]):
                    yield pa.record_batch([found], ["record"])
        yield pa.record_batch([pa.array(joiner.finish(), pa.string())], ["record"])

    whole = F.regexp_replace("record", "\r$", "")
    parsed = F.from_csv("record", schema, {"multiLine": "true", "escape": escape})
    return lines.mapInArrow(records, "record string").select(whole.alias("record")).where("record <> ''").select(parsed.alias("row")).select("row.*")
