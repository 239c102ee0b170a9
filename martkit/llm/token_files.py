"""Write token ids of documents as compressed files in document order, and read them back.

A token file is a Parquet file with one row for each run of about four million
ids. A row lists the documents of its run with their lengths, and holds their
ids as independently coded blocks (see ``range_coder``). Spark writes the rows,
so that a lost task is repeated without leaving half a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.range_coder import Coded, decode, encode
from martkit.llm.tokens import checksum, default_tokenizer, shared_tokenizer
from martkit.llm.words import runs
from martkit.sources.warehouse import new_run_dir

RUN_IDS = 1 << 22

ROW = pa.schema(
    [("shard", pa.int32()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
     ("n_ids", pa.int64()), ("block", pa.int32())]
    + [(n, pa.list_(pa.int64())) for n in ("symbols", "frequencies", "n_words", "checksums")] + [("words", pa.binary())])
ROW_DDL = ("shard int, part int, doc_ids array<bigint>, n_tokens array<bigint>, n_ids bigint, block int, symbols array<bigint>, "
           "frequencies array<bigint>, n_words array<bigint>, checksums array<bigint>, words binary")


def _row(shard: int, part: int, doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    coded = encode(np.concatenate(ids))
    values = [shard, part, doc_ids, np.concatenate(lengths).tolist(), coded.n_ids, coded.block,
              *(x.tolist() for x in (coded.symbols, coded.frequencies, coded.n_words, coded.checksums)), coded.words]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ROW, strict=True)], schema=ROW)


def write_tokens(documents: DataFrame, location: str, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None, run_ids: int = RUN_IDS) -> None:
    """Write the ids of all texts, an end id after each, to token files in ascending order of ids.

    Null and empty texts are their end id alone. Rows without an id come first,
    and rows that repeat an id follow one another.
    """
    path = tokenizer or default_tokenizer()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shard, part = shared_tokenizer(path), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0
        for batch in batches:
            for at, to in runs(batch.column(1)):
                made, first = model.encode(batch.column(1).slice(at, to - at))
                doc_ids += batch.column(0).slice(at, to - at).to_pylist()
                lengths.append(np.diff(first))
                ids.append(made)
                held += len(made)
                if held >= run_ids:
                    yield _row(shard, part, doc_ids, lengths, ids)
                    doc_ids, lengths, ids, held, part = [], [], [], 0, part + 1
        if held:
            yield _row(shard, part, doc_ids, lengths, ids)

    ordered = documents.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(code, ROW_DDL).write.parquet(location)


def read_tokens(spark: SparkSession, location: str, with_ids: bool = False) -> DataFrame:
    """One row for each document of the token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it. A damaged block raises an error.
    """
    stored = spark.read.schema(ROW_DDL).parquet(location)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, part, doc_ids, lengths, n_ids, block, *tables, words = (c[i] for c in batch.columns)
                ids = decode(Coded(n_ids.as_py(), block.as_py(), *(t.values.to_numpy() for t in tables), words.as_py()))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                pieces = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                n = len(pieces)
                columns = [pa.array(np.full(n, shard.as_py(), np.int32)), pa.array(np.full(n, part.as_py(), np.int32)),
                           doc_ids.values, pa.array(ends - lengths), pa.array(lengths), pa.array([checksum(p) for p in pieces], pa.int64())]
                names = ["shard", "part", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int64) for p in pieces], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "shard int, part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    found = stored.mapInArrow(documents, schema + ", ids array<bigint>" * with_ids)
    # One row for each run of ids is ordered here, not one for each document.
    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored.select("shard", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_begin"))
    return found.join(begins, ["shard", "part"]).withColumn("start", F.col("start") + F.col("_begin")).drop("shard", "part", "_begin")


def token_report(documents: DataFrame) -> DataFrame:
    """Write all documents to new token files in the shared work folder and describe what is read back."""
    location = new_run_dir(documents.sparkSession, "token_files")
    write_tokens(documents, location)
    return read_tokens(documents.sparkSession, location)
