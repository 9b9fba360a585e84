"""Frequent phrases and how strongly their words belong together, counted by an index over word numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches
from starloom.llm.ordering import running_totals
from starloom.operators.joins import bounded_broadcast
from starloom.session import checkpointed, scratch_path

#: Words in the texts of one shard, more or less, and bytes of a text that are split at a time.
_SHARD_WORDS, _SPLIT_BYTES = 1_000_000, 4 << 20
#: Frequent words, and phrases of each length, that are sent to every task; beyond that each shard's are joined to it.
_SENT = 400_000
#: Shards in one file.  They are large rows, of which a Parquet file's writer and reader hold many at once.
_SHARDS_PER_FILE = 8
#: A-Z become small, and each mark that ends a piece becomes a full stop.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")


class _Numbers(dict):
    """Numbers of words in the order in which they are met; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _split(text: str) -> Iterator[list[bytes]]:
    """Words of a text with b"." between pieces, some megabytes at a time."""
    folded, at = text.encode().translate(_FOLDED), 0
    while at < len(folded):
        end = folded.find(b".", at + _SPLIT_BYTES) + 1 or len(folded)
        yield folded[at:end].replace(b".", b" . ").split()
        at = end


def write_shards(docs: DataFrame) -> DataFrame:
    """Texts of one language as word numbers: shard, lang, stream (binary), words, counts; nothing crosses a piece's end."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made, held = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers, streams = held.setdefault(lang, (_Numbers({b".": 0}), []))
                for words in _split(text.as_py() or ""):
                    streams.append(np.fromiter(map(numbers.__getitem__, [*words, b"."]), np.uint32, len(words) + 1))
            sizes = {lang: sum(map(len, streams)) for lang, (_, streams) in held.items()}
            for lang, size in sizes.items():
                if size > _SHARD_WORDS or sum(sizes.values()) > 4 * _SHARD_WORDS:
                    yield from flush(made, lang, *held.pop(lang))
                    made += 1
        for shard, lang in enumerate(held, made):
            yield from flush(shard, lang, *held[lang])

    def flush(shard: int, lang: str, numbers: _Numbers, streams: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(numbers) > 1:
            stream = np.concatenate(streams)
            counts = np.bincount(stream, minlength=len(numbers))
            columns = [pa.array([shard], pa.int64()), pa.array([lang]), pa.array([stream.tobytes()], pa.binary()),
                       pa.array([list(numbers)[1:]], pa.list_(pa.binary())), pa.array([counts[1:]], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "lang", "stream", "words", "counts"])

    texts = in_small_batches(docs).select(F.coalesce("lang", F.lit("und")), F.col("text").cast("string"))
    path = scratch_path(docs.sparkSession, "word-numbers")
    texts.mapInArrow(shards, "shard long, lang string, stream binary, words array<binary>, counts array<long>").write.option(
        "compression", "zstd").option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before; the first always does."""
    return np.concatenate([[True], values[1:] != values[:-1]])


class KnownPhrases:
    """Phrases of one length, each a first word and the ``rest``, which is a phrase itself; all three are ids.

    ``of`` keeps those whose parts a shard has; a phrase's number is its place among these.
    """

    def __init__(self, first: np.ndarray, rest: np.ndarray, ids: np.ndarray):
        self.first, self.rest, self.ids = first, rest, ids

    def of(self, words: np.ndarray, shorter: np.ndarray) -> KnownPhrases:
        here = np.isin(self.first, words) & np.isin(self.rest, shorter)
        ids, order = np.unique(self.ids[here], return_index=True)
        found = KnownPhrases(np.searchsorted(words, self.first[here][order]), np.searchsorted(shorter, self.rest[here][order]), ids)
        found.keys = found.first * len(shorter) + found.rest
        found.order, found.shorter = np.argsort(found.keys), len(shorter)
        return found

    def numbers(self, first: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The number of each phrase, -1 where it isn't known."""
        if not len(self.ids):
            return np.full(len(first), -1)
        keys = first * self.shorter + rest
        found = self.order[np.minimum(np.searchsorted(self.keys, keys, sorter=self.order), len(self.ids) - 1)]
        return np.where(self.keys[found] == keys, found, -1)


class PhraseIndex:
    """An FM-index over word numbers, sorted deep enough for phrases of ``depth`` words; 0 ends a piece.

    Row r stands for one place of the stream; rows are sorted by the words that begin there, and ``before[r]`` is the word in
    front of them.  The rows of a phrase are an interval.
    """

    def __init__(self, before: np.ndarray):
        self.before = before

    @classmethod
    def of(cls, stream: np.ndarray, depth: int) -> PhraseIndex:
        places = np.arange(len(stream))
        for _ in range(depth - 1):
            places = (places - 1) % len(stream)
            places = places[np.argsort(stream[places], kind="stable")]
        return cls(stream[places - 1])

    def longer(self, words: np.ndarray, known: list[KnownPhrases]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, rest, count) of all phrases one word longer than the last ``known`` ones, which begin with 2 words.

        ``words`` are the ids of the word numbers from 1, in rising order.  Every word is put in front of every phrase at
        once.  A phrase is followed only while its interval was reached by a left extension of a known phrase, and lies
        within that of a known one, whose right extension it is.
        """
        step = np.argsort(self.before, kind="stable").astype(np.int32)  # from each row, sorted by one more word in front, to the one without it
        front = self.before[step].astype(np.int64) - 1
        starts = new_word = _changes(front)
        number, ids = front[starts], words
        for phrases in [*known, None]:
            inside = np.cumsum(starts, dtype=np.int32) - 1  # the interval each row lies in
            end = inside[step]  # the phrase that is extended to the left
            starts = new_word | _changes(end)
            first = np.flatnonzero(starts)
            rest = number[end[first]]
            going_on = (rest >= 0) & (number[inside[first]] >= 0)
            if phrases is None:
                counts = np.diff(first, append=len(front))
                return words[front[first[going_on]]], ids[rest[going_on]], counts[going_on]
            phrases = phrases.of(words, ids)
            number = np.full(len(first), -1)
            number[going_on] = phrases.numbers(front[first[going_on]], rest[going_on])
            ids = phrases.ids


def index_shards(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lang, n: all its words), (id, lang, word, n) of the words seen ``least`` times, and (shard, before, ids): an index over these."""
    shards = write_shards(docs)
    numbered = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "seen"))
    numbered = numbered.select("shard", "lang", "place", F.col("seen.words").alias("word"), F.col("seen.counts").alias("n"))
    totals = shards.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = numbered.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # common words get small ids, which leaves little to shuffle of the many pairs
    words = checkpointed(running_totals(checkpointed(frequent.select("*", (-F.col("n")).alias("order"), F.lit(1).cast("long").alias("one"))),
                                        ["order", "lang", "word"], {"id": "one"}).select("lang", "word", "n", (F.col("id") + 1).alias("id")))
    shared = listed = None
    if words.count() <= _SENT:
        sent: dict[str, dict[bytes, int]] = {}
        for r in words.collect():
            sent.setdefault(r["lang"], {})[bytes(r["word"])] = r["id"]
        shared = docs.sparkSession.sparkContext.broadcast(sent)
    else:
        listed = numbered.select("shard", "lang", "place", "word").join(words.drop("n"), ["lang", "word"]).select(F.col("shard").alias("of"), "place", "id")

    def index(shard: int, stream: bytes, place: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Keep a shard's frequent words, numbered from 1 in the order of their ids, and index them."""
        order = np.argsort(ids)
        numbers = np.zeros(int(place.max(initial=0)) + 2, np.uint32)
        numbers[place[order] + 1] = np.arange(1, len(ids) + 1)
        found = np.frombuffer(stream, np.uint32)
        found = np.where(found < len(numbers), numbers[np.minimum(found, len(numbers) - 1)], 0).astype(np.uint32)
        beside = np.pad(found > 0, 1)
        found[~(beside[:-2] | beside[2:])] = 0  # alone, so in no phrase
        found = np.pad(found[(found > 0) | _changes(found)], (1, 0))
        before = PhraseIndex.of(found, longest).before
        return pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([before.tobytes()], pa.binary()), pa.array([ids[order]], pa.list_(pa.int64()))],
                                          ["shard", "before", "ids"])

    def index_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, stream, lang, words in zip(*batch.columns):
                known = shared.value.get(lang.as_py(), {})
                ids = np.array([known.get(w, 0) for w in words.as_py()])
                if ids.any():
                    yield index(shard.as_py(), stream.as_py(), np.flatnonzero(ids), ids[ids > 0])

    def index_listed(shard: pa.Table, own: pa.Table) -> pa.Table:
        if not shard.num_rows or not own.num_rows:
            return schema.empty_table()
        return pa.Table.from_batches([index(shard["shard"][0].as_py(), shard["stream"][0].as_py(), own["place"].to_numpy(), own["id"].to_numpy())])

    schema = pa.schema([("shard", pa.int64()), ("before", pa.binary()), ("ids", pa.list_(pa.int64()))])
    columns = "shard long, before binary, ids array<long>"
    if shared:
        indexed = shards.select("shard", "stream", "lang", "words").mapInArrow(index_known, columns)
    else:
        indexed = shards.select("shard", "stream").groupBy("shard").cogroup(listed.groupBy("of")).applyInArrow(index_listed, columns)
    path = scratch_path(docs.sparkSession, "phrase-index")
    indexed.write.option(
        "compression", "zstd").option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(path)
    return totals, words, docs.sparkSession.read.parquet(path)


def count_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """(lang, n: all its words) and (lang, words: array of numbers, phrase: array of words, n) of every phrase seen ``least`` times.

    Phrases grow by a word a round.  A round counts those whose first and last words but one are frequent over all shards.
    """
    totals, words, indexes = index_shards(docs, least, longest)
    shorter = words.select("id", "lang", F.array("id").alias("words"), F.array(F.col("word").cast("string")).alias("phrase"), "n")
    first = shorter.select(F.col("id").alias("first"), F.col("words").alias("first_words"), F.col("phrase").alias("first_phrase"))
    found, sent, listed = shorter, {}, None
    for length in range(2, longest + 1):
        in_shards = _longer_phrases(indexes, length, dict(sent), listed)
        frequent = checkpointed(in_shards.groupBy("first", "rest").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                                .withColumn("id", F.monotonically_increasing_id()))
        if (many := frequent.count()) == 0:
            break
        shorter = checkpointed(frequent.join(shorter.select(F.col("id").alias("rest"), "lang", "words", "phrase"), "rest").join(first, "first")
                               .select("id", "lang", F.concat("first_words", "words").alias("words"), F.concat("first_phrase", "phrase").alias("phrase"), "n"))
        found = found.unionByName(shorter)
        if length == longest:
            break
        if many <= _SENT:
            table = frequent.select("first", "rest", "id").toPandas().to_numpy(np.int64).T
            sent[length] = docs.sparkSession.sparkContext.broadcast(table)
        else:
            own = in_shards.join(frequent.drop("n"), ["first", "rest"]).select(F.col("shard").alias("of"), F.lit(length).alias("length"), "first", "rest", "id")
            own = checkpointed(own)
            listed = own if listed is None else listed.unionByName(own)
    return totals, found.drop("id")


def _longer_phrases(indexes: DataFrame, length: int, sent: dict, listed: DataFrame | None) -> DataFrame:
    """(shard, first, rest, n) of each shard's phrases of ``length`` words; the shorter ones are ``sent``, or ``listed`` by shard."""
    def count(shard: int, before: bytes, ids: np.ndarray, own: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
        tables = [KnownPhrases(*(sent[k].value if k in sent else own[k])) for k in range(2, length)]
        first, rest, n = PhraseIndex(np.frombuffer(before, np.uint32)).longer(ids, tables)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), shard)), pa.array(first), pa.array(rest), pa.array(n)], ["shard", "first", "rest", "n"])

    def count_sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, before, ids in zip(*batch.columns):
                yield count(shard.as_py(), before.as_py(), np.array(ids.values), {})

    def count_listed(index: pa.Table, known: pa.Table) -> pa.Table:
        if not index.num_rows or not known.num_rows:
            return pa.schema([(name, pa.int64()) for name in ("shard", "first", "rest", "n")]).empty_table()
        lengths, *columns = (known[c].to_numpy() for c in ("length", "first", "rest", "id"))
        own = {k: [c[lengths == k] for c in columns] for k in range(2, length)}
        return pa.Table.from_batches([count(index["shard"][0].as_py(), index["before"][0].as_py(), np.array(index["ids"][0].values), own)])

    columns = "shard long, first long, rest long, n long"
    if listed is None:
        return indexes.mapInArrow(count_sent, columns)
    return indexes.groupBy("shard").cogroup(listed.groupBy("of")).applyInArrow(count_listed, columns)


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more and stick together, by language.

    ``docs`` has text and lang (null: ``und``); a null text is empty, and repeated rows count each.  A-Z are lower-cased.  Texts are cut into pieces at
    ``.,;:!?`` and line ends, and pieces into words at spaces and tabs; no phrase crosses pieces.

    Returns lang, phrase (joined by spaces), a (its occurrences), l and r (those of its two parts at the weakest cut), n
    (all words of the language) and score, floor(1000*a*n / (l*r)) at that cut.  Ties go to the earliest cut.  A phrase that only ever occurs within one longer
    phrase of at most ``longest`` words is left out.

    Each shard of texts has an FM-index over the numbers of its frequent words.  Pairs of words are counted in it and
    summed over all shards.  Only frequent ones are extended to three words, and so on, as a phrase is never more frequent than its parts.
    """
    totals, phrases = count_phrases(docs, least, longest)
    phrases = checkpointed(phrases)
    length = F.size("words")
    counts = phrases.select("words", "n")
    part = F.explode(F.array(F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1)))
    within = phrases.where(length > 2).select(part.alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    kept = (phrases.where(length > 1).join(within, "words", "left").where(F.coalesce("longer", F.lit(0)) < F.col("n"))
            .join(bounded_broadcast(totals.withColumnRenamed("n", "all")), "lang"))
    cuts = (kept.select("lang", "words", "phrase", F.col("n").alias("a"), F.col("all").alias("n"), F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
            .withColumn("left", F.slice("words", F.lit(1), F.col("cut"))).withColumn("right", F.slice("words", F.col("cut") + 1, length - F.col("cut")))
            .join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    score = F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return (cuts.groupBy("lang", "words").agg(F.first("phrase").alias("phrase"), F.first("a").alias("a"), F.first("n").alias("n"), weakest.alias("at"))
            .select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "at.l", "at.r", "n", "at.score"))


def best_per_language(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, then occurrences, then spelling, with their ``rank``.

    Slices of a language are ranked first, so that no task sorts all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found
