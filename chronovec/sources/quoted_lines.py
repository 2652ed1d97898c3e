"""Reading one large quoted export with many tasks, records with newlines in a field included.

Whether a line of such a file begins a record depends on all quotes before it, so a reader that must see whole records
takes each file in one task. Here every task reads its own block of lines and notes, for both possible states at the
start of its block, where each record would begin. Once the lines are written, one row per block tells which state was
the right one. Only lines of records that hold a newline are then brought together; all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronovec.session import materialize, new_work_dir

# Line ends are single bytes in these encodings, so a file can be cut at them before it is decoded.
ENCODINGS = ("UTF-8", "US-ASCII", "ISO-8859-1")

# ``open``: an odd number of quotes lies between the start of the block and the start (or end) of the line.
# ``began_outside``: the line at which the record of this line began, if the block starts between records.
# ``began_inside``: the same if the block starts within a quoted field; -1 if the record began in an earlier block.
_NUMBERED = ("file string, block bigint, line bigint, open_before boolean, open_after boolean, "
             "began_outside bigint, began_inside bigint, value string")


def _new_blocks(batch: pa.RecordBatch) -> np.ndarray:
    """Places in the batch where another block of lines starts."""
    changed = pc.or_(pc.not_equal(batch["file"][1:], batch["file"][:-1]),
                     pc.not_equal(batch["block"][1:], batch["block"][:-1]))
    return np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block and note where their records begin, for both states at the block's start."""
    block, line, odd, began = None, 0, 0, [-1, -1]
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = [0, *_new_blocks(batch), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            here = part["file"][0].as_py(), part["block"][0].as_py()
            if here != block:
                block, line, odd, began = here, 0, 0, [-1, -1]
            after = (odd + np.cumsum(part["quotes"].to_numpy())) & 1
            before = np.concatenate([[odd], after[:-1]])
            lines = np.arange(line, line + len(after))
            starts = []
            for state in (0, 1):
                first = np.where(before == state, lines, -1)
                first[0] = max(first[0], began[state])
                starts.append(np.maximum.accumulate(first))
            line, odd, began = line + len(after), int(after[-1]), [int(s[-1]) for s in starts]
            yield pa.RecordBatch.from_arrays(
                [part["file"], part["block"], pa.array(lines), pa.array(before == 1), pa.array(after == 1),
                 pa.array(starts[0]), pa.array(starts[1]), part["value"]],
                names=["file", "block", "line", "open_before", "open_after", "began_outside", "began_inside", "value"],
            )


def _block_states(lines: DataFrame) -> DataFrame:
    """Blocks that start within a quoted field, and the block and line at which that field's record began."""
    last = lines.groupBy("file", "block").agg(
        F.max_by(F.struct("open_after", "began_outside", "began_inside"), "line").alias("last"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    flips = F.coalesce(F.sum(F.col("last.open_after").cast("int")).over(earlier), F.lit(0))
    states = last.withColumn("inside", flips % 2 == 1)
    began = F.when(F.col("inside"), F.col("last.began_inside")).otherwise(F.col("last.began_outside"))
    left_open = (F.col("inside") != F.col("last.open_after")) & (began >= 0)
    states = states.withColumn("left_open", F.when(left_open, F.struct(F.col("block"), began.alias("line"))))
    states = states.withColumn("owner", F.last("left_open", ignorenulls=True).over(earlier))
    return states.where("inside").select("file", "block", "inside", "owner")


def quoted_records(spark: SparkSession, path: str, encoding: str = "UTF-8", quote: str = '"') -> DataFrame:
    """One row per record of the quoted text files in ``path``: ``record``, its text with inner newlines.

    Files are read in blocks, by as many tasks as Spark cuts them into, and their lines are written once under the shared
    folder. Lines end in a newline, or in a carriage return and a newline, of which records keep only the inner ones.
    Blank lines between records are left out. A record is one value, so it must fit into memory; a file whose last quote
    is missing ends in one long record.
    """
    if encoding.upper() not in ENCODINGS:
        raise ValueError(f"can't cut files in {encoding} into lines; use one of {', '.join(ENCODINGS)}")
    value: Column = F.col("value")
    if encoding.upper() != "UTF-8":
        value = F.decode(value.cast("binary"), encoding.upper())
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        value.alias("value"))
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit(quote), F.lit("")))
    numbered = text.withColumn("quotes", quotes.cast("bigint")).mapInArrow(_number_lines, _NUMBERED)
    lines = materialize(numbered, new_work_dir(spark, "export-lines"))

    # At most one row per block of the input, and only of blocks that start within a field: small beside any input.
    lines = lines.join(F.broadcast(_block_states(lines)), ["file", "block"], "left")
    inside = F.coalesce("inside", F.lit(False))
    single = (F.col("open_before") == inside) & (F.col("open_after") == inside)
    whole = lines.where(single).select(F.col("value").alias("record"))

    began = F.when(inside, F.col("began_inside")).otherwise(F.col("began_outside"))
    here = F.struct(F.col("block"), began.alias("line"))
    pieces = lines.where(~single).withColumn("began", F.when(began >= 0, here).otherwise(F.col("owner")))
    joined = pieces.groupBy("file", "began").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("pieces"))
    joined = joined.select(F.array_join(F.col("pieces.value"), "\n").alias("record"))
    records = whole.unionAll(joined).select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    return records.where(F.col("record") != "")
