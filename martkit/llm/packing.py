"""Pack documents into training sequences without padding and without mixing documents.

Each document's ids are cut into pieces whose lengths are powers of two, as in
the binary form of the document's length. A piece is a sequence of its own.
Sequences of equal length form a bucket, from which equally shaped batches are
drawn, so that no id is padding and no sequence attends across documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from martkit.functions.keys import number_rows
from martkit.llm.columns import add_columns, persist
from martkit.llm.tokens import checksum, default_tokenizer, shared_tokenizer

MAX_LENGTH = 4096

PIECES = StructType([StructField(n, ArrayType(LongType())) for n in ("start", "length", "ids_crc32")]
                    + [StructField("doc_tokens", LongType())])


def binary_pieces(length: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths of the pieces, longest first: as many of the longest as fit, then the binary digits of the rest."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _cut(path: str, longest: int):
    tokenizer = shared_tokenizer(path)

    def make(texts: pa.Array) -> list[pa.Array]:
        ids, first = tokenizer.encode(texts)
        columns: list[list] = [[], [], []]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            lengths = binary_pieces(b - a, longest)
            starts = (np.cumsum(lengths) - lengths).tolist()
            for column, values in zip(columns, (starts, lengths, [checksum(ids[a + s : a + s + n]) for s, n in zip(starts, lengths)])):
                column.append(values)
        return [*(pa.array(c, pa.list_(pa.int64())) for c in columns), pa.array(np.diff(first))]

    return make


def pack(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = MAX_LENGTH,
         tokenizer: str | None = None) -> DataFrame:
    """One row for each piece: where it lies in its document and which sequence it fills.

    Columns: the document's id; ``start`` and ``length`` of the piece in the
    document's ids, to which an end id is added; ``ids_crc32``; ``doc_tokens``;
    ``sequence_id``, numbered by length, then by document; ``offset``, the
    piece's place in its sequence, always 0. ``longest`` is a power of two. A
    null or empty text is its end id alone; each row, repeated rows and rows
    without an id too, is a document of its own.
    """
    path = tokenizer or default_tokenizer()
    cut = add_columns(documents.select(id_col, text_col), [text_col], PIECES, lambda: _cut(path, longest), drop=[text_col])
    pieces = persist(cut.select(id_col, "doc_tokens", F.explode(F.arrays_zip("start", "length", "ids_crc32")).alias("p"))
                     .select(id_col, "p.*", "doc_tokens"), "pieces")
    numbered = number_rows(pieces, ["length", id_col, "start"], "sequence_id", start=-1)
    return numbered.select(id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
