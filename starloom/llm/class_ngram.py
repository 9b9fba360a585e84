"""Scoring texts by a class-based bigram model, with classes found by exchange clustering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches
from starloom.session import scratch_path

#: The most frequent words found the classes, which all words seen twice or more then join.
#: Words seen once or never are classed by their last two bytes.
CLUSTERED, CLASSES, ENDINGS = 1_000, 40, 64
#: All classes: learned ones, endings, and the end of a text.
_SIZE = CLASSES + ENDINGS + 1
#: Counts of so many frequent words are sent to every task; those of all others are joined.
HEAD = 200_000
#: Words that a task sums up before it hands on their counts, and bits of such a count.
_FLUSH, _COUNT_BITS = 4_000_000, 23


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def _ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


class _Symbols(dict):
    """Numbers of listed words; any other word has the number of its ending, after all words."""

    def __init__(self, words: list[bytes], size: int):
        super().__init__(zip(words, range(size)))
        self.size = size

    def __missing__(self, word: bytes) -> int:
        return self.size + _ending(word)


@dataclass
class ClassModel:
    """All that scoring needs, for head words, then endings, then the end of a text."""

    head: list[bytes]
    context: np.ndarray  # what each is to the word after it: a founder's class, else its ending's
    class_of: np.ndarray
    emission: np.ndarray  # log10 of the word given its class; for endings without the word's own count
    base: np.ndarray  # log10 of the count plus one; 0 for endings
    transition: np.ndarray  # log10 of a class after a context
    class_tokens: np.ndarray  # log10
    of_ending: np.ndarray  # log10 of an unseen word, by class
    base_total: float
    tokens: int


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts.  Each task sums what it can before words are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > 500_000:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def count_neighbours(docs: DataFrame, words: list[bytes]) -> np.ndarray:
    """How often each symbol follows each other one: the given words, the endings of others, and the end of a text."""
    size = len(words) + ENDINGS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, totals, held, n = _Symbols(words, len(words)), np.zeros(size * size, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                found = _with_ends(symbols, words_of(text.as_py()), size - 1)
                held.append(found[:-1] * size + found[1:])
                n += len(found)
                if n > 2_000_000:
                    totals += np.bincount(np.concatenate(held), minlength=len(totals))
                    held, n = [], 0
        if held:
            totals += np.bincount(np.concatenate(held), minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["pair", "n"])

    pairs = docs.select(F.col("text").cast("string")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    return table.reshape(size, size)


def _with_ends(symbols: _Symbols, words: list[bytes], end: int) -> np.ndarray:
    found = np.full(len(words) + 2, end, np.int64)
    found[1:-1] = np.fromiter(map(symbols.__getitem__, words), np.int64, len(words))
    return found


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clustering(follows: np.ndarray, words: int, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """Class of every symbol: the first ``words`` are exchanged between classes, the others keep their own.

    Each word in turn moves to the class that gives the training text the
    highest likelihood, until a round moves none or ``rounds`` are over.
    """
    fixed = len(follows) - words
    class_of = np.concatenate([np.arange(words) % classes, classes + np.arange(fixed)])
    size = classes + fixed
    member = np.zeros((len(follows), size))
    member[np.arange(len(follows)), class_of] = 1
    pairs = member.T @ follows @ member
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            own, old = follows[w, w], class_of[w]
            after = np.bincount(class_of, follows[w], size)
            before = np.bincount(class_of, follows[:, w], size)
            after[old] -= own
            before[old] -= own
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= own
            rows, columns, each = pairs[:classes], pairs[:, :classes].T, np.arange(classes)
            with_rows, with_columns = _entropy(rows + after) - _entropy(rows), _entropy(columns + before) - _entropy(columns)
            both = pairs[each, each]
            gain = (with_rows.sum(1) - with_rows[each, each] + with_columns.sum(1) - with_columns[each, each]
                    + _entropy(both + after[:classes] + before[:classes] + own) - _entropy(both))
            for totals, n in ((rows.sum(1), after.sum() + own), (columns.sum(1), before.sum() + own)):
                gain -= _entropy(totals + n) - _entropy(totals)
            new = int(np.argmax(gain))
            class_of[w] = new
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += own
            moved += new != old
        if not moved:
            break
    return class_of


class _Contexts(dict):
    """Numbers of words in the order in which they are met, and what each is to its neighbours; 0 is the end of a text."""

    def __init__(self, founded: dict[bytes, int]):
        super().__init__({b"": 0})
        self.founded, self.contexts = founded, [_SIZE - 1]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        found = self.founded.get(word)
        self.contexts.append(CLASSES + _ending(word) if found is None else found)
        return number


def count_contexts(docs: DataFrame, founded: dict[bytes, int]) -> DataFrame:
    """(word, seen): how often each context stands before a word, or (from slot ``_SIZE`` on) after it.

    Contexts are the classes of the ``founded`` words and the endings of all others, so each task counts them straight
    from its texts and sends one packed row per word: slots and counts share numbers of 32 bits.  The empty word is the end of a text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Contexts(founded), [np.zeros(1, np.int64)], 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                held.append(np.fromiter(map(numbers.__getitem__, (*words, b"")), np.int64, len(words) + 1))
                size += len(words)
                if size >= _FLUSH:
                    yield packed(numbers, np.concatenate(held))
                    numbers, held, size = _Contexts(founded), [np.zeros(1, np.int64)], 0
        yield packed(numbers, np.concatenate(held))

    def packed(numbers: _Contexts, stream: np.ndarray) -> pa.RecordBatch:
        contexts = np.array(numbers.contexts)[stream]
        beside = np.concatenate([stream[1:] * (2 * _SIZE) + contexts[:-1], stream[:-1] * (2 * _SIZE) + _SIZE + contexts[1:]])
        keys, counts = np.unique(beside, return_counts=True)
        word, slots = np.divmod(keys, 2 * _SIZE)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        offsets = pa.array(np.append(starts, len(keys)), pa.int32())
        words = list(numbers)
        return pa.RecordBatch.from_arrays([
            pa.array([words[k] for k in word[starts].tolist()], pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array((slots << _COUNT_BITS | counts).astype(np.int32)))], ["word", "seen"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, seen array<int>")
    return parts.groupBy("word").agg(F.flatten(F.collect_list("seen")).alias("seen"))


def _unpacked(seen: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots, counts, and how many of them each word has."""
    codes = seen.flatten().to_numpy()
    return codes >> _COUNT_BITS, codes & (1 << _COUNT_BITS) - 1, np.diff(seen.offsets.to_numpy())


def join_classes(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """``contexts`` with n, a word's occurrences, and its most likely class, for words seen twice or more.

    ``table`` says how often each class of the founding words follows each other one.  A word joins the class
    whose own neighbours make the word's neighbours likeliest.  Words seen once have the class of their ending.
    """
    after, before = table[:CLASSES] + 0.1, table[:, :CLASSES].T + 0.1
    weights = np.concatenate([np.log(before / before.sum(1, keepdims=True)).T, np.log(after / after.sum(1, keepdims=True)).T])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 2_000) for at in range(0, batch.num_rows, 2_000)):
                word, packed = part.columns
                slot, n, sizes = _unpacked(packed)
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                best = np.add.reduceat(weights[slot] * n[:, None], starts).argmax(1)
                seen = np.add.reduceat(np.where(slot < _SIZE, n, 0), starts)
                own = [(c if k > 1 else CLASSES + _ending(w)) if w else _SIZE - 1
                       for w, c, k in zip(word.to_pylist(), best.tolist(), seen.tolist())]
                yield pa.RecordBatch.from_arrays([word, pa.array(seen), pa.array(own, pa.int32()), packed], ["word", "n", "class", "seen"])

    return contexts.mapInArrow(choose, "word binary, n long, class int, seen array<int>")


def count_transitions(classed: DataFrame) -> np.ndarray:
    """How often each class follows each context.  Every task adds up its words first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE * _SIZE)
        for batch in batches:
            slot, n, sizes = _unpacked(batch.column(1))
            pair = slot.astype(np.int64) * _SIZE + np.repeat(batch.column(0).to_numpy(), sizes)
            total += np.bincount(pair[slot < _SIZE], n[slot < _SIZE], len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].astype(np.int64))], ["pair", "n"])

    table = np.zeros(_SIZE * _SIZE)
    for r in classed.select("class", "seen").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r["pair"]] = r["n"]
    return table.reshape(_SIZE, _SIZE)


def train_class_model(docs: DataFrame, vocabulary: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from ``docs`` (text), whose word counts are ``vocabulary``; also returns (word, n, class) of all words."""
    founders = [bytes(r["word"]) for r in vocabulary.orderBy(F.desc("n"), "word").limit(CLUSTERED).collect()]
    follows = count_neighbours(docs, founders)
    founder_class = exchange_clustering(follows, len(founders))
    member = np.zeros((len(follows), _SIZE))
    member[np.arange(len(follows)), founder_class] = 1
    founded = dict(zip(founders, founder_class.tolist()))
    path = scratch_path(docs.sparkSession, "word-classes")
    join_classes(count_contexts(docs, founded), member.T @ follows @ member).write.option("compression", "zstd").parquet(path)
    classed = docs.sparkSession.read.parquet(path)
    follows = count_transitions(classed)

    tokens, members = np.zeros(_SIZE), np.zeros(_SIZE)
    for r in classed.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[r["class"]], members[r["class"]] = r["n"], r["words"]
    texts, total, distinct = tokens[-1], tokens.sum(), members.sum()
    head = classed.where("word <> X''").orderBy(F.desc("n"), "word").limit(HEAD).select("word", "n", "class").collect()
    words, counts = [bytes(r["word"]) for r in head], np.array([r["n"] for r in head], float)
    own, others = np.array([r["class"] for r in head], int), np.arange(CLASSES, _SIZE)
    context = np.array([founded[w] if w in founded else CLASSES + _ending(w) for w in words], int)
    class_tokens = np.log10(np.maximum(tokens, 1))
    of_ending = -np.log10(tokens + members + 1)
    emission = np.concatenate([np.where(own < CLASSES, np.log10(counts) - class_tokens[own], np.log10(counts + 1) + of_ending[own]),
                               of_ending[CLASSES:-1], [0.0]])
    single = (follows.sum(0) + 1) / (follows.sum() + _SIZE)
    transition = np.log10((follows + _SIZE * single) / (follows.sum(1, keepdims=True) + _SIZE))
    base = np.concatenate([np.log10(counts + 1), np.zeros(ENDINGS), [np.log10(texts + 1)]])
    model = ClassModel(words, np.concatenate([context, others]), np.concatenate([own, others]), emission, base, transition,
                       class_tokens, of_ending, float(np.log10(total + distinct + 1)), int(total))
    return model, classed.select("word", "n", "class")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a class bigram model, beside that of plain word counts.

    ``docs`` has doc_id and text, null being an empty text; the model learns from the rows
    where ``training`` holds.  Tokens are a text's words and then its end.
    A token's probability is that of its class after the word before it, times
    that of the word within its class.  Exchange clustering of the most frequent
    words founds the classes, and all words seen twice or more join them by their
    neighbours.  Other words are classed by their ending, and within an ending all unseen
    words together weigh as much as a word seen once would without smoothing.  As the
    word before, a founding word counts by its class and any other by its ending.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (words by add-one smoothed counts), score and perplexity.
    Repeated rows are scored each.  Counts and classes of frequent words go to
    every task, those of the others are joined by word.
    """
    learned = in_small_batches(docs).where(training)
    model, classes = train_class_model(learned, count_words(learned))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what frequent words add to its sums, and one for each other word and what stands before it."""
        from pyspark import TaskContext

        m, row = shared.value, TaskContext.get().partitionId() << 33
        size = len(m.head)
        symbols = _Symbols(m.head, size)
        for batch in batches:
            sums, rows, rare, before = [], [], [], []
            for doc_id, text in zip(*batch.columns):
                words = words_of(text.as_py())
                found = _with_ends(symbols, words, size + ENDINGS)
                context, found = m.context[found[:-1]], found[1:]
                others = np.flatnonzero((found >= size) & (found < size + ENDINGS))
                rare += [words[k] for k in others.tolist()]
                before.append(context[others])
                rows.append(np.full(len(others), row))
                known = np.ones(len(found), bool)
                known[others] = False
                own = found[known]
                total = float((m.emission[own] + m.transition[context[known], m.class_of[own]]).sum())
                sums.append((row, doc_id.as_py(), len(found), len(own) - int(m.tokens == 0), float(m.base[own].sum()), total))
                row += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*sums), types)] if sums else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sums), pa.binary()), pa.nulls(len(sums), pa.int32())], names)
            if rare:
                empty = [pa.nulls(len(rare), t) for t in types[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), *empty, pa.array(rare, pa.binary()),
                                                  pa.array(np.concatenate(before), pa.int32())], names)

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            row, word, before, n, own = batch.columns
            seen = n.fill_null(0).to_numpy()
            ending = np.array([CLASSES + _ending(w) for w in word.to_pylist()], int)
            own = np.where(seen > 0, own.fill_null(0).to_numpy(), ending)
            base = np.log10(seen + 1.0)
            within = np.where(own < CLASSES, np.log10(np.maximum(seen, 1)) - m.class_tokens[own], base + m.of_ending[own])
            yield pa.RecordBatch.from_arrays([row, pa.array((seen > 0).astype(np.int64)), pa.array(base),
                                              pa.array(within + m.transition[before.to_numpy(), own])], ["row", "n_known", "base", "score"])

    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "word", "before"]
    types = [pa.int64()] * 4 + [pa.float64()] * 2
    path = scratch_path(spark, "text-scores")
    (docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, (
        "row long, doc_id long, n_tokens long, n_known long, base double, score double, word binary, before int"))
     .write.option("compression", "zstd").parquet(path))
    parts = spark.read.parquet(path)
    rare = (parts.where("word IS NOT NULL").select("row", "word", "before").join(classes, "word", "left").select("row", "word", "before", "n", "class")
            .mapInArrow(score_rare, "row long, n_known long, base double, score double"))
    empty = [F.lit(None).cast("long").alias(c) for c in ("doc_id", "n_tokens")]
    sums = (parts.where("word IS NULL").drop("word", "before").unionByName(rare.select("*", *empty)).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("n_known", "base", "score")]))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * model.base_total).alias("base_score"), "score",
                       F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
