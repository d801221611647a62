"""Encoding texts with a sentencepiece model, and decoding ids back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillwise.llm.chunk_table import piece_encoder
from tillwise.llm.common import text_chunks


def encode_pieces(docs: DataFrame, model: str, end_id: int | None = None, decode: bool = False) -> DataFrame:
    """Ids of each whole text of ``doc_id, text``: ``doc_id, ids``.

    The ids are those that the library gives for the whole text, followed by ``end_id``
    where one is given. Null texts count as empty; rows with equal ids stay apart.
    With ``decode`` the column ``decoded`` holds the text that the ids decode to.
    """
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def encode(batches):
        encoder = piece_encoder(model)
        for batch in batches:
            keys = batch.column("doc_id")
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                encoded = [ids + end for ids in encoder.encode(texts)]
                edges = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
                values = np.frombuffer(b"".join(encoded), "<i4")
                columns = [keys.slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(edges), pa.array(values))]
                if decode:
                    flat = values.tolist()
                    columns.append(pa.array(encoder.model.decode(
                        [flat[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema.add("decoded", T.StringType())
    names = schema.names
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
