"""Tables that a job writes on its way, and texts handed to Python in slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from adlytics import storage

SLICE_CHARS = 8_000_000
#: Folders written since each open `scratch` began.
_written: list[list[str]] = []


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the session's shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = storage.new_run_dir(df.sparkSession, "llm")
    for folders in _written[-1:]:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Removes, at its end, the tables that `stored` has written since, but for those stored by the function it gives."""
    folders: list[str] = []
    _written.append(folders)

    def kept(df: DataFrame) -> DataFrame:
        table = stored(df)
        folders.pop()
        return table

    try:
        yield kept
    finally:
        _written.remove(folders)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def pieces(batches: Iterable[pa.RecordBatch], text: int, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in pieces of about `chars` bytes of column number `text`.

    A single longer text makes a piece of its own; no text is cut.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(lengths):
            if held and held + n > chars:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def slices(batches: Iterable[pa.RecordBatch], text: int = 1, chars: int = SLICE_CHARS) -> Iterator[list[list]]:
    """The same pieces, each as lists of its columns' values."""
    for piece in pieces(batches, text, chars):
        yield [c.to_pylist() for c in piece.columns]
