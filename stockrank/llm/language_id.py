"""Language identification by sparse logistic regression on character n-grams."""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.llm.storage import slices

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
SLICE = 1 << 20
UNDETERMINED = "und"
SCALE = 30.0


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all runs of 1 to 3 characters, lower-cased, slice by slice."""
    for i in range(0, len(text), SLICE):
        part = text[i : i + SLICE + 2].lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + c[2:]
        n = min(SLICE, len(c))
        for order, grams in enumerate((c, two, three), 1):
            h = grams[:n] * np.uint32(0xC2B2AE3D) + np.uint32(order)
            yield ((h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)


def frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur in ``text`` and their shares of all its n-grams."""
    counts = np.zeros(BUCKETS, np.int64)
    for h in ngrams(text):
        counts += np.bincount(h, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at.astype(np.int32), (counts[at] / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """Weights per bucket and language, with the inverse document frequencies multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        logits, n = np.zeros(len(self.languages)), 0
        for h in ngrams(text):
            logits += self.weights[h].sum(0, dtype=np.float64)
            n += len(h)
        p = softmax((logits * (SCALE / max(n, 1)) + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(rows: list, labels: np.ndarray, classes: int, l1: float, l2: float, alpha: float = 0.5, beta: float = 1.0, passes: int = 3):
    """Follow the regularised leader with elastic-net penalties; the last bucket holds the bias."""
    z = np.zeros((BUCKETS + 1, classes))
    n = np.zeros((BUCKETS + 1, classes))

    def weights(zi, ni):
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of all logits under which held-back labels are likeliest."""
    if not len(logits):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 120))
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def learn(docs: DataFrame, rows_per_language: int = 1500, l1: float = 1e-4, l2: float = 1e-4) -> LanguageModel | None:
    """Fit a model to ``docs`` (``text``, ``lang``); rows with a null in either are left out.

    Document frequencies cover all rows. The weights are fitted to about
    ``rows_per_language`` rows of each language, drawn by a hash of the text; of
    rows with the same text one counts. A fifth of them only set the
    temperature. Returns None without rows.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool)
        for batch in slices(batches, 0):
            for text in batch.column(0):
                for h in ngrams(text.as_py()):
                    seen[h] = True
                at = np.flatnonzero(seen)
                total[at] += 1
                seen[at] = False
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["bucket", "n"])

    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    found = docs.select("text").mapInArrow(document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    idf = np.full(BUCKETS + 1, np.log1p(sum(counts.values())))
    idf[found.bucket] = np.log1p(sum(counts.values()) / found.n)
    idf[BUCKETS] = 1.0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(*batch.columns, strict=True):
                at, share = frequencies(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([at]), pa.array([share])], ["lang", "at", "share"])

    rate = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, rows_per_language / n)]), F.col("lang"))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52) < rate).dropDuplicates()
    drawn = drawn.mapInArrow(features, "lang string, at array<int>, share array<float>").toArrow()
    languages = sorted(counts)
    labels = np.array([languages.index(name) for name in drawn["lang"].to_pylist()], int)
    rows = []
    for at, share in zip(drawn["at"], drawn["share"], strict=True):
        at = np.append(at.values.to_numpy(), np.int32(BUCKETS))
        rows.append((at, (np.append(share.values.to_numpy() * SCALE, 1.0) * idf[at]).astype(np.float32)))
    del drawn
    aside = np.arange(len(rows)) % 5 == 4
    w = fit_ftrl([r for r, a in zip(rows, aside, strict=True) if not a], labels[~aside], len(languages), l1, l2)
    logits = np.array([x @ w[at] for (at, x), a in zip(rows, aside, strict=True) if a])
    return LanguageModel(languages, (w[:-1] * idf[:-1, None]).astype(np.float32), w[-1], fit_temperature(logits, labels[aside]))


def language(spark: SparkSession, model: LanguageModel | None, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for the whole of column ``text``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            text, name, score = text.as_py(), UNDETERMINED, 0.0
            if shared.value is not None and text is not None and any(c.isalpha() for c in text):
                name, score = shared.value.predict(text)
            names.append(name)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(F.col(text).cast("string"))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole ``text`` of each row.

    Null texts, texts without any letter, and all texts when nothing was
    learned get ``und`` and 0. Input columns named like the new ones are
    replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "score")
    found = docs.withColumn("_language", language(docs.sparkSession, model))
    return found.select(*docs.columns, "_language.lang_pred", "_language.score")


def drop_unidentified(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language cannot be told with at least ``least_score``, all columns kept.

    Without a model nothing can be told, and all rows with letters stay.
    """
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("_document"), language(docs.sparkSession, model).alias("_language"))
    return found.where((F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= least_score)).select("_document.*")
