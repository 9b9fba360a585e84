"""The corpus pipeline: from raw documents to training sequences.

Documents without text or letters go, one document of each group of
near duplicates stays, sources are mixed to their target weights, and what is
left is packed into sequences.  Each stage is written as Parquet and read again
by the next one, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.language_id import has_letters, identify_languages, train_languages
from starloom.llm.mixing import mix_sources
from starloom.llm.packing import pack_documents
from starloom.llm.simhash import near_duplicates
from starloom.operators.joins import bounded_broadcast
from starloom.session import checkpointed, scratch_path


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Text and the ``used`` columns, and all columns but text in one, ``row``, so that no operator meets the name of another."""
    return docs.select("text", *used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns as they were before ``set_aside``, but for the ``changed`` ones."""
    return rows.select(*[(changed[c] if c in changed else F.col("text" if c == "text" else f"row.`{c}`")).alias(c) for c in columns])


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and give those without ``lang`` the language found.

    If no document names its language there is nothing to learn from, and ``lang`` stays as it is.
    """
    docs = docs.where(has_letters(F.col("text")))
    model = train_languages(docs)
    if model is None:
        return docs
    found = identify_languages(set_aside(docs), model)
    return restored(found, docs.columns, lang=F.coalesce("row.lang", "lang_pred"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first by doc_id, nulls last.

    Rows are told apart by a number of their own, which is written down before
    they are grouped, so repeated and null ids count as rows like any other.
    """
    path = scratch_path(spark, "numbered-documents")
    set_aside(docs).withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "text"), shingle=3, max_bits=3)
    members = checkpointed(groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.number")
    repeats = checkpointed(members.select("number").join(kept, "number", "left_anti"))
    return restored(rows.join(bounded_broadcast(repeats), "number", "left_anti"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep four fifths of the tokens, in the target proportions of domains, languages and sources."""
    mixed = mix_sources(queries.with_mixture_tree(set_aside(docs, "doc_id", "lang", "source")), queries.MIXTURE_LEVELS, queries.mixture_weights(spark),
                        fraction=0.8, max_epochs=1, seed=20)
    return restored(mixed.where("copies > 0"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two length."""
    return pack_documents(docs, queries.tokenizer_path())


STAGES = [("language identification", identify), ("near-duplicate removal", deduplicate),
          ("source mixture", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
