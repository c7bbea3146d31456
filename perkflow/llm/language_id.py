"""Language identification trained on a labelled part of the corpus.

The model is a sparse multinomial logistic regression on TF-IDF weights of
hashed character n-grams (one to three characters), trained with the
follow-the-regularised-leader method under an elastic-net penalty. Afterwards
one temperature is fitted on rows that the training did not see, so that the
score is a probability.

Document frequencies are counted over all labelled documents. The regression
itself is fitted in one task, on at most ``per_language`` different texts of each
language, drawn by a hash of the text; predictions read every text whole.

Defined results: a null text, or one without a letter, is ``und`` with score 0.
So is every text if nothing was learned, because no row has both a language and
letters. An empty table gives an empty result. Ids, sources and labels are never
inputs of a prediction.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from perkflow.llm.tables import free_name

FEATURES, MAX_N = 1 << 15, 3
UNDETERMINED = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text."""
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), 1 << 19):  # bounds the memory for very long texts
        part = text[max(0, start - MAX_N + 1):start + (1 << 19)].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        old = min(start, MAX_N - 1)
        grams = codes
        for n in range(1, MAX_N + 1):
            if n > 1:
                grams = grams[:-1] * np.uint64(0x110003) + codes[n - 1:]
            slots = (((grams + np.uint64(n)) * _STEP) >> np.uint64(49)).astype(np.int64)
            # Of the characters repeated from the part before, only n-grams that reach beyond them are new.
            counts += np.bincount(slots[max(0, old - n + 1):], minlength=FEATURES)
    return counts


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and their weights, of length 1 together."""
    counts = ngram_counts(text)
    found = np.flatnonzero(counts)
    values = (1 + np.log(counts[found])) * idf[found]
    return found, values / max(np.sqrt((values ** 2).sum()), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 0.002, l2: float = 0.001, epochs: int = 3) -> np.ndarray:
    """Weights by follow-the-regularised-leader, one row at a time, each coordinate at its own rate."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for (found, values), label in zip(rows, labels):
            w = weights(found)
            error = _softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error
            before = n[found]
            after = before + g * g
            z[found] += g - (np.sqrt(after) - np.sqrt(before)) / alpha * w
            n[found] = after
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the true labels most likely.

    One imagined error among the rows keeps the scores below certainty when
    every row was right.
    """
    n, classes = logits.shape
    if not n or classes < 2:
        return 1.0
    share = np.full((n, classes), 1 / (n + 2) / (classes - 1))
    share[np.arange(n), labels] = 1 - 1 / (n + 2)
    choices = np.geomspace(0.02, 20, 300)
    loss = [-(share * np.log(_softmax(logits / t) + 1e-12)).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def training_texts(known: DataFrame, texts: dict[str, int], per_language: int) -> DataFrame:
    """``text, lang, drawn``: ``per_language`` different texts of each language, or all if it has fewer.

    ``texts`` has the number of different texts of each language.
    """
    place = F.pmod("drawn", F.lit(1 << 20))
    # About twice as many as needed, so that few rows are ranked.
    rates = F.create_map(*(F.lit(x) for lang, n in texts.items() for x in (lang, min(1.0, (2 * per_language + 100) / n))))
    some = (known.withColumn("drawn", F.xxhash64("text", F.lit(1))).where(place < rates[F.col("lang")] * (1 << 20))
            .groupBy("lang", "drawn").agg(F.min("text").alias("text")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "drawn"))
    return some.withColumn("rank", rank).where(F.col("rank") <= per_language).select("text", "lang", "drawn")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1500) -> LanguageModel:
    """Learn from the rows that have a language and letters."""
    known = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
             .where(F.col("lang").isNotNull() & has_letter(F.col("text"))))
    sizes = (known.groupBy("lang", F.xxhash64("text", F.lit(1)).alias("drawn")).count()
             .groupBy("lang").agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("texts")).collect())
    if not sizes:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                docs += ngram_counts(text.as_py()) > 0
        found = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(docs[found])], names=["slot", "docs"])

    total = sum(r["rows"] for r in sizes)
    idf = np.full(FEATURES, np.log(1.0 + total) + 1)
    for r in known.select("text").mapInArrow(frequencies, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).collect():
        idf[r["slot"]] = np.log((1 + total) / (1 + r["docs"])) + 1

    languages = sorted(r["lang"] for r in sizes)
    sample = training_texts(known, {r["lang"]: r["texts"] for r in sizes}, per_language)

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("drawn", "ascending"), ("text", "ascending")])
        labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
        rows = [tf_idf(x.as_py(), idf) for x in table["text"]]
        spare = np.arange(len(rows)) % 5 == 4  # for the temperature
        weights = fit_ftrl([r for r, s in zip(rows, spare) if not s], labels[~spare], len(languages))
        logits = np.array([v @ weights[f] for (f, v), s in zip(rows, spare) if s]).reshape(-1, len(languages))
        model = LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), fit_temperature(logits, labels[spare]))
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    return pickle.loads(sample.groupBy().applyInArrow(fitted, "model binary").first()["model"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the calibrated probability of that language."""
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    @F.arrow_udf(kind)
    def identify(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text, letters in zip(texts, lettered):
            lang, score = UNDETERMINED, 0.0
            if letters.as_py() and model.languages:
                found, values = tf_idf(text.as_py(), model.idf)
                p = _softmax(values @ model.weights[found] / model.temperature)
                lang, score = model.languages[int(p.argmax())], float(p.max())
            langs.append(lang)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return identify(text, has_letter(text))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_lift: float = 1.1) -> DataFrame:
    """``docs`` without texts of undetermined language.

    These have no letters, or no language that is ``min_lift`` times as likely as
    a blind guess. Short texts score low but mostly right, so the bar is low. If
    the model knows no language, only texts without letters go.
    """
    if not model.languages:
        return docs.where(has_letter(F.col(text_col)))
    least = min(min_lift / max(len(model.languages), 1), 0.9)
    found = free_name(docs)
    return (docs.withColumn(found, language_of(F.col(text_col), model))
            .where((F.col(found)["lang"] != UNDETERMINED) & (F.col(found)["score"] >= least)).drop(found))
