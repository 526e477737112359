"""Byte-level BPE of long texts as a tree reduction.

A text is halved until its parts are short, the parts are encoded on their own, and neighbours are
joined up the tree. Only tokens near the seam can change: a window of tokens around it is encoded again
and grows until its outermost tokens come out as they were. Then every two adjacent tokens of the
joined sequence are known to be each other's neighbours in an encoding, which makes the sequence the
encoding of the whole text. Decoding concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.bpe import ByteBpe, byte_bpe
from lakeloom.llm.words import row_slices

LEAF_CHARACTERS = 512
LEAF_TOKENS = 1 << 12
SEAM_TOKENS = 2


def join_tokens(bpe: ByteBpe, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of two adjacent texts as one, from the ids of each."""
    if not len(left) or not len(right):
        return left if len(left) else right
    before = after = SEAM_TOKENS
    while True:
        before, after = min(before, len(left)), min(after, len(right))
        try:
            window = bpe.decode_bytes([*left[-before:].tolist(), *right[:after].tolist()]).decode()
        except UnicodeDecodeError:  # The window begins or ends inside a character.
            before, after = 2 * before, 2 * after
            continue
        ids = bpe.encode_text(window)
        # What an apostrophe or white space belongs to also depends on the character before or after it.
        stable_left = before == len(left) or (ids[0] == left[-before] and window[0] != "'")
        stable_right = after == len(right) or (ids[-1] == right[after - 1] and not window[-1].isspace())
        if stable_left and stable_right:
            return np.concatenate([left[:len(left) - before], ids, right[after:]])
        before, after = before * (1 if stable_left else 2), after * (1 if stable_right else 2)


def encode_by_halves(bpe: ByteBpe, text: str, leaf: int = LEAF_CHARACTERS) -> np.ndarray:
    """The ids of a text; parts of at most ``leaf`` characters are encoded directly."""
    if len(text) <= leaf:
        return bpe.encode_text(text)
    half = len(text) // 2
    return join_tokens(bpe, encode_by_halves(bpe, text[:half], leaf), encode_by_halves(bpe, text[half:], leaf))


def decode_by_halves(bpe: ByteBpe, ids: np.ndarray, leaf: int = LEAF_TOKENS) -> bytes:
    """The bytes that the ids stand for."""
    if len(ids) <= leaf:
        return bpe.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_by_halves(bpe, ids[:half], leaf) + decode_by_halves(bpe, ids[half:], leaf)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``ids``) for each row: the whole text's token ids, little-endian unsigned 32-bit.

    ``vocabulary`` is the path of a ``.tiktoken`` rank file that every executor can read. Null and empty
    texts have no ids. Rows that repeat an id are encoded one by one; an empty table stays empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            for part in row_slices(batch, "text"):
                ids = [encode_by_halves(bpe, text or "").astype("<u4", copy=False).tobytes()
                       for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``id``, ``ids``) with the decoded bytes of each row as ``content``."""
    rows = encoded.select("id", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            for part in row_slices(batch, "ids"):
                content = [decode_by_halves(bpe, np.frombuffer(ids, "<u4")) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(content, pa.binary())], ["id", "ids", "content"])

    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, content binary")
