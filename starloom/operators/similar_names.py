"""Names that differ in a few characters, found by joins on equal pieces."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpointed


def folded(name: str) -> Column:
    """A name without outer spaces and in lower case."""
    return F.lower(F.trim(name))


def _pieces(length: Column, edits: int) -> Column:
    """Where each of ``edits`` + 1 nearly equal pieces of a text of ``length`` characters lies: part, start (from 1), size."""
    def piece(part: Column) -> Column:
        start = F.floor(part * length / (edits + 1))
        return F.struct(part.alias("part"), (start + 1).cast("int").alias("start"),
                        (F.floor((part + 1) * length / (edits + 1)) - start).cast("int").alias("size"))
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), piece)


def nearest_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """For each ``name`` of the first table, the nearest ``name`` of the second, at most ``edits`` characters away.

    Case and outer spaces do not count.  Returns name, nearest (the smallest of the equally near), distance, and
    equally_near (how many there are); NULL, NULL and 0 if none is near enough.

    Equal names are found first, then those one change away, and so on; a name that has found its nearest is not
    compared any further.
    """
    forms = checkpointed(known.filter(F.col("name").isNotNull()).select("name").distinct().groupBy(folded("name").alias("form"))
                         .agg(F.min("name").alias("nearest"), F.count(F.lit(1)).alias("names")))
    wanted = checkpointed(names.filter(F.col("name").isNotNull()).select("name").distinct().withColumn("asked", folded("name")))
    left, found = wanted.select("asked").distinct(), []
    for distance in range(edits + 1):
        near = checkpointed(_names_at(left, forms, distance).groupBy("asked").agg(F.min("nearest").alias("nearest"), F.sum("names").alias("equally_near")))
        found.append(near.withColumn("distance", F.lit(distance)))
        left = left.join(near, "asked", "left_anti")
    best = functools.reduce(DataFrame.unionByName, found)
    return wanted.join(best, "asked", "left").select("name", "nearest", "distance", F.coalesce("equally_near", F.lit(0)).cast("bigint").alias("equally_near"))


def _names_at(asked: DataFrame, forms: DataFrame, distance: int) -> DataFrame:
    """(asked, form, nearest, names) of all forms exactly ``distance`` changes from an asked name, if none is nearer.

    Of ``distance`` + 1 pieces of a known name, so many changes leave one whole, shifted by as many places at most.  So only
    names that share such a piece are compared, by an equi-join, and no near name is missed.
    """
    pieces = (forms.withColumn("length", F.length("form")).withColumn("p", F.explode(_pieces(F.col("length"), distance)))
              .select("form", "nearest", "names", "length", "p.part", F.substring("form", F.col("p.start"), F.col("p.size")).alias("piece")))
    lengths = F.sequence(F.greatest(F.length("asked") - distance, F.lit(0)), F.length("asked") + distance)
    tries = (asked.withColumn("length", F.explode(lengths)).withColumn("p", F.explode(_pieces(F.col("length"), distance)))
             .withColumn("start", F.explode(F.sequence(F.greatest(F.col("p.start") - distance, F.lit(1)), F.col("p.start") + distance)))
             .select("asked", "length", "p.part", F.substring("asked", F.col("start"), F.col("p.size")).alias("piece")).distinct())
    # few rows meet in many pairs, so the tasks are set here and not by the size of the rows
    key, tasks = ["length", "part", "piece"], 4 * asked.sparkSession.sparkContext.defaultParallelism
    return (tries.repartition(tasks, *key).join(pieces.repartition(tasks, *key), key)
            .filter(F.levenshtein("asked", "form", distance) == distance).select("asked", "form", "nearest", "names").distinct())
