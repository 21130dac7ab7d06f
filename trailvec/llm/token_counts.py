"""Token counts of whole texts, in batches of equal bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.subwords import PIECE, subword_encoder
from trailvec.llm.text_batches import SLICE_BYTES, byte_lengths, slices_by_bytes, whole_texts


def safe_parts(text: str, size: int) -> list[str]:
    """Cuts a long text into parts of about ``size`` characters, each cut right before white space.

    Token counts of the parts add up to that of the text.  A run without white
    space stays whole, however long it is.
    """
    parts, start = [], 0
    while len(text) - start > size:
        word = PIECE.match(text, start + size)  # ends where white space follows a word
        # The match may begin inside a word or in white space; only the end of a word is safe.
        end = word.end() if word else len(text)
        parts.append(text[start:end])
        start = end
    return parts + [text[start:]] if start < len(text) or not parts else parts


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole text, beside its id.

    Only lengths leave the Arrow function.  A null or empty text has no bytes
    and no tokens; repeated rows are counted each; other columns are ignored.
    Texts above ``slice_bytes`` are counted in parts cut at safe places.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer_path)
        for rows in slices_by_bytes(batches, "text", slice_bytes):
            texts, n_bytes = whole_texts(rows.column("text")), byte_lengths(rows.column("text"))
            if n_bytes[-1] <= slice_bytes:  # only the last text of a slice can be longer than the slice
                n_tokens = encoder.lengths_of(texts)
            else:
                parts = safe_parts(texts[-1].as_py(), slice_bytes // 4)
                long = sum(int(encoder.lengths_of(pa.array([part]))[0]) for part in parts)
                n_tokens = np.append(encoder.lengths_of(texts[:-1]), long)
            yield pa.record_batch([rows.column("id"), pa.array(n_bytes), pa.array(n_tokens, pa.int64())],
                                  ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
