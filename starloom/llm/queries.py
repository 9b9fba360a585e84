"""Jobs that apply the corpus operators to a data folder's documents, pages, conversations and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.class_ngram import score_texts
from starloom.llm.collocations import best_per_language, mine_collocations
from starloom.llm.grid_join import link_vectors
from starloom.llm.language_id import identify_languages, train_languages
from starloom.llm.mixing import count_tokens, mix_sources
from starloom.llm.packing import pack_documents
from starloom.llm.page_text import extract_pages
from starloom.llm.phrase_fingerprint import fingerprint_splices
from starloom.llm.role_repair import repair_roles
from starloom.llm.sharding import balanced_shards
from starloom.llm.simhash import near_duplicates
from starloom.llm.vector_search import nearest_vectors
from starloom.llm.whitening import whiten_vectors

#: The mixture's tree, and its target weights among siblings; nodes that are not listed weigh 1.
MIXTURE_LEVELS = ("domain", "lang", "source")
CRAWL_SOURCES = ("src0",)
MIXTURE_WEIGHTS = (("domain", "crawl", 2.0), ("domain", "curated", 3.0),
                   ("lang", "en", 4.0), ("lang", "de", 2.0), ("lang", "fr", 2.0), ("lang", "es", 2.0))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn with the role that makes its conversation legal, in chat markup."""
    return repair_roles(spark.read.parquet(f"{folder}/conversations.parquet"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a class bigram model; one fold of seven is held out of training."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(documents(spark, folder).select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "perplexity")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's phrase fingerprint, and how it compares with an edited copy and with the next document."""
    return fingerprint_splices(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal UTF-8 size."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(sized, 8).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links at cosine 0.98 within its label, and the component that they form."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.98)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; one fold of five is held out of training."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 5) == 0
    model = train_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group: three-word shingles, three bits."""
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", hexadecimal.alias("fingerprint"), "component_id")


def with_mixture_tree(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that the mixture needs: domain and tokens."""
    crawled = F.col("source").isin(*CRAWL_SOURCES)
    return (docs.withColumn("domain", F.when(crawled, "crawl").otherwise("curated"))
            .withColumn("tokens", count_tokens(F.col("text"))))


def mixture_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MIXTURE_WEIGHTS, "level string, name string, weight double")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is read by a mixture of half the corpus's tokens, in up to four epochs."""
    docs = with_mixture_tree(documents(spark, folder)).select("doc_id", "tokens", *MIXTURE_LEVELS)
    return mix_sources(docs, MIXTURE_LEVELS, mixture_weights(spark), fraction=0.5, max_epochs=4, seed=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length, with a checksum of the ids."""
    return pack_documents(documents(spark, folder), tokenizer_path()).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length")


def whole_numbers(embedding: str, scale: int, shift: int = 0) -> Column:
    """A vector's components as floor(scale * component) + shift; null if it is null or holds null or non-finite ones.

    Products are held within 2^52 either way, where doubles stop telling whole numbers apart.
    """
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    most = F.lit(2.0**52)
    return F.when(finite, F.transform(embedding, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, most), -most)) + shift))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first eight principal components, each scaled to variance 1."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_numbers("embedding", 1024, 100_000).alias("x"))
    return whiten_vectors(vectors, components=8).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one, in steps of 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_numbers("embedding", 256).alias("x"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    found = best_per_language(mine_collocations(documents(spark, folder), least=100, longest=5), 2_000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
