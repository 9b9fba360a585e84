"""Packing documents into training sequences by power-of-two decomposition."""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches

#: The split pattern of byte-level BPE.
_UNIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row that is left to ``tokenizers``: some hundred thousand more would end ``tiktoken``.
_LONG_SPACE = 100_000
_SPACES = re.compile(r"\s+")


def _byte_of_letter() -> dict[str, int]:
    """Bytes by the letters that stand for them in a vocabulary: printable ones by themselves, others by 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    Gives what ``tokenizers`` gives for a byte-level BPE file with
    ``Tokenizer.encode(text, add_special_tokens=False)``, several times as
    fast: ``tiktoken`` merges the bytes, by the ranks of the same file.
    """

    def __init__(self, tokenizer_path: str):
        import tiktoken

        self._path = tokenizer_path
        with open(tokenizer_path, encoding="utf-8") as file:
            described = json.load(file)
        self._added = [t["content"] for t in described["added_tokens"]]
        letters = _byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, token)): rank
                 for token, rank in described["model"]["vocab"].items() if token not in self._added}
        self._encoding = tiktoken.Encoding("file", pat_str=_UNIT, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def _tokenizer(self):
        """Loaded only where a text holds a special token or very long white space, to save memory."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> bytes:
        long_space = len(text) > _LONG_SPACE and any(m.end() - m.start() > _LONG_SPACE for m in _SPACES.finditer(text))
        if long_space or any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(array("I", self._encoding.encode_ordinary(text)), "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return TextEncoder(tokenizer_path)


def binary_pieces(n: int, longest: int) -> list[int]:
    """Lengths that add up to ``n``: as many of ``longest`` as fit, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Cut each document's tokens into pieces of power-of-two length, each a sequence of its own.

    ``docs`` has doc_id and text; ``longest`` is a power of two.  A document
    is its token ids and then ``end_id``, so a null or empty text is one
    token.  No sequence holds tokens of two documents and none needs padding.
    ``sequence_length`` names the bucket from which batches of equal shape are
    drawn.  Returns one row per piece: doc_id, start, length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id (unique), offset (always 0, as a
    piece fills its sequence), sequence_length.  Rows with equal or null doc_id
    are separate documents.  Each row is encoded where it is read, without a
    shuffle.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n, start = len(ids) // 4, 0
                for length in binary_pieces(n, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                    start += length
                held += len(ids)
                if held > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    pieces = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long"))
            .withColumn("sequence_length", F.col("length")))
