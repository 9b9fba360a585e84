"""Near-duplicate documents by SimHash, found through the bit counts of fingerprint segments."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches
from starloom.llm.components import connected_components, spanning_links
from starloom.session import checkpointed

#: The 32 two-bit segments of a fingerprint, in six groups.
_GROUPS = [range(k * 32 // 6, (k + 1) * 32 // 6) for k in range(6)]
_LOW_BITS = 0x5555555555555555
#: Largest cell that one step compares at once; larger ones are compared block by block.
_BLOCK = 4096
#: Words hashed at a time, which bounds the memory that a very long text takes.
_WORDS_AT_ONCE = 200_000


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are split at ASCII white space, after A-Z are lower-cased.  Every
    shingle counts, repeats included; a text of fewer words is one shingle and
    a text without words has fingerprint zero.  A bit is 1 if it is set in over
    half of the XXH64 hashes (seed 42).
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width, total, ones = min(shingle, len(words)), 0, np.zeros(64, np.int64)
    for at in range(0, len(words) - width + 1, _WORDS_AT_ONCE):
        part = words[at : at + _WORDS_AT_ONCE + width - 1]
        runs = zip(*(part[k:] for k in range(width)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
    bits = np.packbits(ones * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def segment_counts(fingerprint: Column) -> Column:
    """How many bits each two-bit segment has set, written in unary (00, 01 or 11).

    The Manhattan distance of two such embeddings is the number of bits in
    which they differ.  It never exceeds the fingerprints' own distance.
    """
    high = F.shiftrightunsigned(fingerprint, 1)
    some, both = fingerprint.bitwiseOR(high), fingerprint.bitwiseAND(high)
    low = F.lit(_LOW_BITS)
    return some.bitwiseAND(low).bitwiseOR(F.shiftleft(both.bitwiseAND(low), 1))


def _masks(max_bits: int) -> list[int]:
    """Bits of every choice of groups of which one must agree fully if ``max_bits`` segments or fewer differ."""
    group = [sum(3 << (2 * s) for s in segments) for segments in _GROUPS]
    masks = [sum(chosen) for chosen in itertools.combinations(group, len(group) - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are close: first by the embedding's distance, then by the fingerprints themselves."""
    near = np.flatnonzero(np.bitwise_count(_embed(a) ^ _embed(b)) <= max_bits)
    return near[np.bitwise_count(a[near] ^ b[near]) <= max_bits]


def _embed(x: np.ndarray) -> np.ndarray:
    high, low = x >> np.uint64(1), np.uint64(_LOW_BITS)
    return ((x | high) & low) | ((x & high & low) << np.uint64(1))


def _links_within(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the close pairs among rows that share a cell; rows are sorted by cell."""
    left, right, at = [], [], np.arange(len(cell))
    for step in range(1, len(cell)):
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        close = at[_close(prints[at], prints[at + step], max_bits)]
        left.append(close)
        right.append(close + step)
    if not left:
        return np.empty(0, int), np.empty(0, int)
    return spanning_links(len(cell), np.concatenate(left), np.concatenate(right))


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in ``max_bits`` bits or fewer.

    ``prints`` has id and fingerprint, both distinct longs; ``max_bits`` is 5 at most.
    Returns enough links to connect whatever close pairs connect, not every pair.

    Each fingerprint is placed by its segment counts.  Two within ``max_bits``
    differ in as many segment counts at most, so some choice of the other
    segment groups agrees fully: these choices are the cells of the grid.
    Rows of a cell are compared by Manhattan distance, then exactly.  A cell of
    over 4,096 fingerprints is cut into blocks, and each pair of blocks is a
    task's work of its own.
    """
    if not 0 <= max_bits < len(_GROUPS):
        raise ValueError("max_bits must be 0 to 5")
    counts = segment_counts(F.col("fingerprint"))
    masks = F.array(*[F.struct(F.lit(k).alias("choice"), F.lit(m).cast("long").alias("mask"))
                      for k, m in enumerate(_masks(max_bits))])
    cells = (prints.select("id", "fingerprint", F.explode(masks).alias("m"))
             .select("id", "fingerprint", F.xxhash64("m.choice", counts.bitwiseAND(F.col("m.mask"))).alias("cell"))
             .repartition("cell").sortWithinPartitions("cell", "fingerprint"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links as (a, b); rows of large cells as (a, cell, fingerprint, block)."""
        held: list[pd.DataFrame] = []
        for rows in itertools.chain(batches, [None]):
            if rows is not None:
                held.append(rows)
                if sum(map(len, held)) < 50_000 or rows["cell"].iloc[-1] == held[0]["cell"].iloc[0]:
                    continue
            if not held:
                return
            ready, held = pd.concat(held, ignore_index=True), []
            if rows is not None:  # the last cell may go on in the next batch
                open_cell = ready["cell"] == ready["cell"].iloc[-1]
                held, ready = [ready[open_cell]], ready[~open_cell].reset_index(drop=True)
            place = ready.groupby("cell", sort=False).cumcount()
            large = ready.groupby("cell", sort=False)["id"].transform("size") > _BLOCK
            small = ready[~large]
            ids, p = small["id"].to_numpy(), small["fingerprint"].to_numpy().view(np.uint64)
            i, j = _links_within(small["cell"].to_numpy(), p, max_bits)
            yield pd.DataFrame({"a": ids[i], "b": ids[j], "cell": 0, "fingerprint": 0, "block": -1})
            if large.any():
                rest = ready[large]
                yield pd.DataFrame({"a": rest["id"], "b": 0, "cell": rest["cell"], "fingerprint": rest["fingerprint"],
                                    "block": place[large] // _BLOCK})

    found = checkpointed(cells.mapInPandas(compare, "a long, b long, cell long, fingerprint long, block int"))
    links = found.where("block < 0").select("a", "b")
    return links.unionByName(_links_of_blocks(found.where("block >= 0"), max_bits))


def _links_of_blocks(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links within the cells that are cut into blocks, from each pair of their blocks."""
    blocks = rows.groupBy("cell").agg(F.max("block").alias("last"))
    pairs = (rows.join(blocks, "cell")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, p = group["a"].to_numpy(), group["fingerprint"].to_numpy().view(np.uint64)
        left, right = [], []
        for k in range(len(p) - 1):
            close = k + 1 + _close(np.full(len(p) - k - 1, p[k]), p[k + 1 :], max_bits)
            left.append(np.full(len(close), k))
            right.append(close)
        if not left:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        i, j = spanning_links(len(p), np.concatenate(left), np.concatenate(right))
        return pd.DataFrame({"a": ids[i], "b": ids[j]})

    return (pairs.select("cell", "low", "high", "a", "fingerprint")
            .groupBy("cell", "low", "high").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``docs`` has doc_id and text; doc_id is not null.  Documents link if their
    SimHash fingerprints differ in ``max_bits`` bits or fewer, and
    ``component_id`` is the smallest doc_id that links reach.  Equal
    fingerprints are compared once, however many documents share them; a null
    or wordless text has fingerprint zero and links like any other.  Repeated
    rows come back as often as they came.
    """
    @F.pandas_udf("long")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    prints = checkpointed(in_small_batches(docs).select("doc_id", fingerprint_of(F.col("text").cast("string")).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(close_fingerprints(distinct, max_bits))
    component = (distinct.join(groups, distinct["id"] == groups["node"], "left")
                 .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
