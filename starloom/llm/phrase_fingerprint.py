"""Fingerprints of the phrases that Lempel-Ziv compression finds in a document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches

#: Smallest phrase hashes that a fingerprint keeps.
SIGNATURE_SIZE = 64


def phrases(text: str) -> set[str]:
    """The dictionary that LZ78 builds over a text's characters: each phrase is a known one and the next character."""
    found: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in found:
            found.add(phrase)
            phrase = ""
    return found


def signature(text: str) -> np.ndarray:
    """The smallest 32-bit hashes of the text's phrases, ascending; all of them if they are few."""
    found = phrases(text)
    if not found:
        return np.empty(0, np.uint32)
    hashes = (pd.util.hash_array(np.array(list(found), dtype=object), categorize=False) >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > 4 * SIGNATURE_SIZE:
        hashes = np.partition(hashes, 2 * SIGNATURE_SIZE)[: 2 * SIGNATURE_SIZE]
    return np.unique(hashes)[:SIGNATURE_SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common: 1 for equal signatures, also for two empty ones."""
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    lowest = np.concatenate([[True], ~twice]).cumsum()  # rank of each value in the union, from 1
    size = min(SIGNATURE_SIZE, int(lowest[-1]))
    return float((twice & (lowest[1:] <= size)).sum() / size)


def as_text(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next_row(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) by doc_id, one stretch of ids per partition, with the row that follows each stretch.

    Adds ``follows``: false for a stretch's own rows, and true for copies of
    the next stretch's first row, which sort last.  The first document of all
    follows the last.  Each text is shuffled once; only the ids that start a
    stretch reach the driver.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))  # null ids come first
    keyed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), key.alias("key"))
    cuts = [k / n for k in range(1, n)] or [0.5]
    found = keyed.agg(F.min("key").alias("first"),
                      F.percentile_approx("key", cuts, 100 * n).alias("starts")).first()
    starts = sorted(set(found["starts"] or []) - {found["first"]})
    bounds = F.array(*[F.lit(s).cast("long") for s in starts]) if starts else F.array().cast("array<long>")
    stretch = F.size(F.filter(bounds, lambda b: b <= F.col("key")))
    own = F.struct(stretch.alias("stretch"), F.lit(False).alias("follows"))
    before = F.struct(F.when(F.col("key") == found["first"], F.lit(len(starts))).otherwise(stretch - 1).alias("stretch"),
                      F.lit(True).alias("follows"))
    is_start = F.array_contains(bounds, F.col("key")) | (F.col("key") == F.lit(found["first"]))
    return (keyed.withColumn("to", F.explode(F.when(is_start, F.array(own, before)).otherwise(F.array(own))))
            .select("doc_id", "text", "key", "to.*")
            .repartitionById(len(starts) + 1, F.col("stretch"))
            .sortWithinPartitions("follows", "key", "text").select("doc_id", "text", "follows"))


def fingerprint_splices(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its splice with the next one by doc_id.

    A text's fingerprint is the minimum-hash signature of its Lempel-Ziv
    phrases, in hexadecimal.  The phrases run over characters, so that texts
    without white space have as many as others.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: how alike the
    fingerprint is to the splice's and to the next document's.  A null text
    counts as empty, and the fingerprint of an empty text is empty.  Rows of
    equal doc_id follow each other by text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, out = None, []
        for batch in batches:
            for doc_id, text, follows in zip(batch.column(0), batch.column(1), batch.column(2)):
                text = text.as_py()
                now = doc_id.as_py(), text, signature(text)
                if previous:
                    out.append(_compared(*previous, text, now[2]))
                previous = None if follows.as_py() else now
                if follows.as_py():
                    break
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)], _NAMES)
                out = []

    return with_next_row(in_small_batches(docs)).mapInArrow(compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def _compared(doc_id, text: str, own: np.ndarray, following: str, of_next: np.ndarray) -> tuple:
    edited = spliced(text, following)
    of_edited = signature(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_text(own), as_text(of_edited),
            likeness(own, of_edited), likeness(own, of_next))
