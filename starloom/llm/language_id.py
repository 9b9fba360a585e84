"""Language identification: the family first, then one-versus-one machines within it."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches

#: Families of closely related written languages, by ISO 639-1 code.  A language that is not listed is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "pt", "it", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "ur", "mr", "ne", "bn", "gu", "pa"),
    "semitic": ("ar", "he", "mt"),
}
UNKNOWN = "und"
_FEATURES = 8192
_BYTES_AT_ONCE = 1_000_000


def features(text: str) -> np.ndarray:
    """Square roots of the shares of a text's byte runs of length 1 to 3, at unit length."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(_FEATURES)
    for at in range(0, len(data), _BYTES_AT_ONCE):
        part = data[at : at + _BYTES_AT_ONCE + 2].astype(np.uint32)
        own = min(len(part), _BYTES_AT_ONCE)
        runs = [part[:own], (part[:-1] * 256 + part[1:])[:own], ((part[:-2] * 256 + part[1:-1]) * 256 + part[2:])[:own]]
        for length, run in enumerate(runs):
            # multiplicative hashing: the top 13 bits of a 32-bit product
            slots = ((run + np.uint32(length << 24)) * np.uint32(2654435761)) >> np.uint32(19)
            counts += np.bincount(slots, minlength=_FEATURES)
    values = np.sqrt(counts)
    size = np.sqrt(values @ values)
    return values / size if size else values


def train_machine(x: np.ndarray, y: np.ndarray, strength: float = 10.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine (labels -1 and 1), by dual coordinate descent.

    Both classes weigh the same in total.  The last column of ``x`` is 1, so the last weight is the bias.
    """
    limit = strength * np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    squares, alpha, w = np.einsum("ij,ij->i", x, x, dtype=float), np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / squares[i], 0.0), limit[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


@dataclass
class LanguageModel:
    """One machine for each family, and one for each pair of languages within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a confidence from 0 to 1.  Ties go to the first language by name."""
        x = np.append(features(text), 1.0)
        margins = self.family_weights @ x
        best = int(np.argmax(margins))
        rivals = np.delete(margins, best)
        score = 1.0 if not len(rivals) else _logistic(margins[best] - rivals.max())
        languages = self.families[best]
        votes, sureness = dict.fromkeys(languages, 0), dict.fromkeys(languages, 1.0)
        for a, b in itertools.combinations(languages, 2):
            margin = float(self.pair_weights[a, b] @ x)
            winner = a if margin >= 0 else b
            votes[winner] += 1
            sureness[winner] = min(sureness[winner], _logistic(2 * abs(margin)))
        language = max(languages, key=lambda name: votes[name])
        return language, score * sureness[language]


def _logistic(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * margin)))


def _family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes), f"only {language}")


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_languages(labelled: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Learn from a sample of ``labelled`` (doc_id, text, lang); None if it holds no labelled text.

    The sample is bounded: ``per_language`` texts of each language, the first
    by a hash of doc_id.  Their features, not their texts, reach the driver.
    """
    known = labelled.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    # Hashes below a bound keep about twice the wanted rows of each language before any are ordered.
    place = F.xxhash64("doc_id")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    span = float(1 << 63)
    bounds = F.create_map(*[F.lit(v) for lang, n in sizes.items()
                            for v in (lang, min(span, span * (4 * per_language / n) - span))])
    near = known.where(place.cast("double") <= F.element_at(bounds, F.col("lang"))).select("lang", "text", place.alias("place"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text")) <= per_language

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.append(features(t), 1).astype(np.float32).tobytes() for t in rows["text"]]
            yield pd.DataFrame({"lang": rows["lang"], "place": rows["place"], "x": found})

    sample = in_small_batches(near.withColumn("first", first).where("first")).mapInPandas(measure, "lang string, place long, x binary").toPandas()
    sample = sample.sort_values(["lang", "place", "x"])
    names = sample["lang"].to_numpy()
    x = np.frombuffer(b"".join(sample.pop("x")), np.float32).reshape(len(names), -1)
    groups: dict[str, list[str]] = {}
    for language in sorted(sizes):
        groups.setdefault(_family_of(language), []).append(language)
    families = list(groups.values())
    model = LanguageModel(families, np.stack([
        train_machine(x, np.where(np.isin(names, f), 1.0, -1.0)) if len(families) > 1 else np.zeros(_FEATURES + 1)
        for f in families]))
    for family in families:
        for a, b in itertools.combinations(family, 2):
            rows = (names == a) | (names == b)
            model.pair_weights[a, b] = train_machine(x[rows], np.where(names[rows] == a, 1.0, -1.0))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the column ``text`` alone.

    ``lang_pred`` is one of the model's languages.  It is ``und``, with score 0,
    if the text is null or has no letter, or if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) if t is not None and any(map(str.isalpha, t)) else (UNKNOWN, 0.0)
                 for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    return in_small_batches(docs).withColumn("_found", predict(F.col("text").cast("string"))).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_found.lang_pred", "_found.score")
