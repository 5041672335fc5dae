"""Tell the language of texts with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three letters. The
model is a multinomial logistic regression trained by follow-the-regularised-
leader with L1 and L2 penalties, which leaves most weights at zero, and a
temperature fitted on texts kept apart makes its scores honest probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import read

FEATURES = 1 << 15
GRAMS = (1, 2, 3)
GROUP = 256
GROUP_CHARS = 1 << 20
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


@dataclass(frozen=True)
class Training:
    """``per_language`` bounds the labelled sample; it is split over ``shards`` that learn side by side."""

    per_language: int = 2500
    shards: int = 4
    epochs: int = 4
    rate: float = 2.0
    l1: float = 0.02
    l2: float = 0.1


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    weights: np.ndarray
    temperature: float = 1.0


def is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0]


def groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (i - start == GROUP or size + len(text) > GROUP_CHARS):
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts and the number of the text that has each.

    Letters count in lower case; whatever lies between words counts as one space.
    """
    lower = [t.lower() for t in texts]
    code = np.frombuffer("\n".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lower])[:len(code)]
    letter = is_letter()[code]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    code, text, letter = np.where(letter, code, 0)[keep].astype(np.uint32), text[keep], letter[keep]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code, letter = np.concatenate([[0], code, [0]]).astype(np.uint32), np.concatenate([[False], letter, [False]])
    text = np.concatenate([text[:1], text, text[-1:]])
    after = text.copy()  # a space belongs to the words on both sides
    after[:-1] = np.where(letter[:-1], text[:-1], text[1:])
    found, owner, value = [], [], np.zeros(len(code), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        value = value[:len(code) - n + 1] * np.uint32(0x9E3779B1) + code[n - 1:] + np.uint32(n)
        if n in GRAMS:
            last = text[n - 1:]
            use = (after[:len(last)] == last) & (letter[:len(last)] if n == 1 else True)
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append((mixed >> np.uint32(17)).astype(np.int64)[use])
            owner.append(last[use])
    return np.concatenate(found), np.concatenate(owner)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in groups(texts):
            feature, text = ngrams(texts[a:b])
            has = np.zeros((b - a, FEATURES), bool)
            has[text, feature] = True
            seen += has.sum(axis=0)
    some = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["feature", "docs"])


def inverse_frequency(texts: DataFrame, total: int) -> np.ndarray:
    """log((1 + texts) / (1 + texts with the n-gram)) over all of ``texts``."""
    counts = texts.select("text").mapInArrow(_count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros(FEATURES)
    docs[counts["feature"]] = counts["docs"]
    return np.log((1 + total) / (1 + docs))


def leader(texts: list[str], labels: np.ndarray, n_labels: int, idf: np.ndarray, how: Training) -> np.ndarray:
    """Weights after follow-the-regularised-leader has seen the texts ``epochs`` times."""
    z, squares = np.zeros((FEATURES, n_labels)), np.zeros((FEATURES, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * how.l1 - z[at]
        return np.where(np.abs(z[at]) > how.l1, pull / ((1 + np.sqrt(squares[at])) / how.rate + how.l2), 0)

    rows = []
    for text, label in zip(texts, labels):
        feature, count = np.unique(ngrams([text])[0], return_counts=True)
        if len(feature):
            rows.append((feature, count / count.sum() * idf[feature], label))
    for _ in range(how.epochs):
        for feature, x, label in rows:
            w = weights(feature)
            logit = x @ w
            error = np.exp(logit - logit.max())
            error /= error.sum()
            error[label] -= 1
            step = np.outer(x, error)
            grown = squares[feature] + step ** 2
            z[feature] += step - (np.sqrt(grown) - np.sqrt(squares[feature])) / how.rate * w
            squares[feature] = grown
    return weights(slice(None))


def logits(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of scores for each text, and whether the text has letters."""
    feature, text = ngrams(texts)
    size = np.bincount(text, minlength=len(texts))
    total = np.stack([np.bincount(text, weights=column[feature], minlength=len(texts)) for column in weights.T], axis=1)
    return total / np.maximum(size, 1)[:, None], size > 0


def probabilities(scores: np.ndarray, temperature: float) -> np.ndarray:
    out = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
    return out / out.sum(axis=1, keepdims=True)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    tried = np.geomspace(0.01, 20, 200)
    loss = [-np.log(probabilities(scores, t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))]) if len(labels) else 1.0


def train(labelled: DataFrame, how: Training = Training()) -> Model:
    """Learn from rows with ``text`` and ``lang``; rows without either are left out.

    N-gram frequencies come from all rows. The classifier learns from a sample
    that a hash of the text picks, about ``how.per_language`` texts for each
    language; one more shard of that size per language sets the temperature.
    """
    rows = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return Model((), np.zeros((FEATURES, 0)))
    idf = inverse_frequency(rows, sum(counts.values()))
    chance = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(how.per_language * (1 + 1 / how.shards) / n))])
    order = F.xxhash64("text")
    sample = rows.withColumn("order", order).where(order / 2.0 ** 64 + 0.5 < chance[F.col("lang")])
    sample = sample.withColumn("shard", F.pmod(F.hash("order"), F.lit(how.shards + 1)))
    number = {lang: i for i, lang in enumerate(languages)}

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["order", "text", "lang"])
        weights = leader(part["text"].tolist(), part["lang"].map(number).to_numpy(), len(languages), idf, how)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    learned = sample.where(F.col("shard") < how.shards).groupBy("shard").applyInPandas(learn, "weights binary").collect()
    if not learned:
        return Model(languages, np.zeros((FEATURES, len(languages))))
    weights = np.mean([np.frombuffer(r["weights"], np.float32).reshape(FEATURES, -1) for r in learned], axis=0) * idf[:, None]

    def score(part: pd.DataFrame) -> pd.DataFrame:
        scores, known = logits(part["text"].tolist(), weights)
        return pd.DataFrame({"scores": list(scores[known]), "label": part["lang"].map(number).to_numpy()[known]})

    apart = sample.where(F.col("shard") == how.shards).groupBy("shard").applyInPandas(score, "scores array<double>, label int").toPandas()
    return Model(languages, weights, best_temperature(np.array(apart["scores"].tolist()), apart["label"].to_numpy()) if len(apart) else 1.0)


def _identify(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for a, b in groups(texts) if model.languages else ():
                scores, known = logits(texts[a:b], model.weights)
                chance = probabilities(scores, model.temperature)
                best[a:b], score[a:b] = np.where(known, chance.argmax(axis=1), len(names) - 1), np.where(known, chance.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: Model, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row with ``lang_pred`` and its probability ``score``.

    Only ``text`` is looked at. Null texts, texts without a letter, and all
    texts if no language was learned, are ``und`` with score 0.
    """
    rows = docs.select(*carry, F.col("text").cast("string").alias("_text"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(_identify(model), f"{fields}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, for measuring: never used in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on those not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return identify(docs.withColumn("held_out", held_out(F.col("doc_id"))), model, ("doc_id", "held_out"))
