"""Helpers for operators that compute new columns from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructField, StructType

from martkit.llm.words import runs
from martkit.sources.warehouse import new_run_dir

#: Given runs of the input columns, returns one Arrow array for each new column.
Maker = Callable[..., Sequence[pa.Array]]


def add_columns(df: DataFrame, inputs: Sequence[str], fields: StructType,
                maker: Callable[[], Maker], drop: Sequence[str] = ()) -> DataFrame:
    """Add the columns ``fields``, computed from the columns ``inputs``, in one pass without a shuffle.

    ``maker`` is called once in each task, so that it can load a model, and
    returns the function that computes the columns. That function is given runs
    of rows whose first input column holds about 2 MB of text, so memory doesn't
    depend on the batch size. A column of ``df`` with the name of a new one is
    replaced; the columns ``drop`` are read but not returned.
    """
    new = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in new and f.name not in drop]
    names, read = [f.name for f in kept], list(inputs)
    types = [_arrow_type(f) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = maker()
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in read]
            for at, to in runs(columns[0]):
                part = batch.slice(at, to - at)
                made = make(*(c.slice(at, to - at) for c in columns))
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(n)) for n in names]
                    + [a if a.type == t else a.cast(t) for a, t in zip(made, types, strict=True)],
                    names=names + [f.name for f in fields],
                )

    return df.mapInArrow(run, StructType(kept + [StructField(f.name, f.dataType) for f in fields]))


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)


def persist(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared work folder and read it back.

    Unlike a cache, the written table survives the loss of executors and cuts the lineage.
    """
    path = f"{new_run_dir(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table with up to this many rows of a few numbers (a few hundred MB at most) may be sent whole to every executor.
BROADCAST_ROWS = 5_000_000


def send_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for a broadcast join if it is small; else Spark shuffles both sides."""
    return broadcast(table) if table.count() <= rows else table
