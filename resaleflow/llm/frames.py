"""Helpers for operators that hand Arrow batches of a DataFrame to numpy code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from resaleflow.sources.storage import run_folder

#: Stands for a missing id, so that rows without one sort first and can be joined.
NO_ID = -(1 << 63)


def id_key(column: str = "doc_id"):
    """The id as a long; a missing one becomes `NO_ID`."""
    return F.coalesce(F.col(f"`{column}`").cast("long"), F.lit(NO_ID))


def text_key(column: str = "text"):
    """A digest of the text, which tells rows apart that share an id or have none."""
    return F.xxhash64(F.col(f"`{column}`"))


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_columns(frame: DataFrame, added: str, fn: Callable[[pa.RecordBatch], dict], drop: tuple[str, ...] = ()) -> DataFrame:
    """Runs `fn` on each batch and puts the columns it returns beside (or in place of) the frame's own.

    `added` is the schema of the returned columns, such as "n_words long". Columns in `drop` are
    handed to `fn` but not returned.
    """
    new = frame.sparkSession.createDataFrame([], added).schema
    gone = {c.lower() for c in drop} | {f.name.lower() for f in new}
    kept = [f for f in frame.schema if f.name.lower() not in gone]
    schema = type(new)(kept + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = fn(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name) for f in kept] + [pa.array(out[f.name]) for f in new], [f.name for f in schema]
                )

    return frame.mapInArrow(run, schema)


def keep_written(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows, written once as a table in the shared folder of `spark.checkpoint.dir`.

    Later jobs read them from there instead of computing them again, also after executors are lost.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
