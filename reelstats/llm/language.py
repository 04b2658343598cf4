"""Language of texts, by character n-grams.

A sparse multinomial logistic regression on TF-IDF weights, trained with
follow-the-regularised-leader under an elastic-net penalty. A temperature then
makes the scores match how often predictions are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelstats.llm.labelled import held_out

SLOTS = 1 << 14
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of two and three characters of the whole text, and how often each occurs.

    Letters are lower-cased; each other character counts as a space. Both arrays
    are empty if there are no letters.
    """
    code = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
    letter = letter_table()[code]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.r_[np.uint32(32), np.where(letter, code, np.uint32(32)), np.uint32(32)]
    keep = np.r_[True, (code[1:] != 32) | (code[:-1] != 32)]
    code = code[keep].astype(np.uint64)
    two = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + code[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    three = two[:-1] * np.uint64(0x165667B19E3779F9) + code[2:] * np.uint64(0xD6E8FEB86659FD93)
    count = np.bincount((np.r_[two, three] >> np.uint64(50)).astype(np.int64), minlength=SLOTS)
    found = np.flatnonzero(count)
    return found, count[found]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, count = grams(text)
        value = (1 + np.log(count)) * self.idf[found]
        return found, value / max(1e-9, np.sqrt((value * value).sum()))

    def chances(self, found: np.ndarray, value: np.ndarray) -> np.ndarray:
        energy = value @ self.weights[found] / self.temperature
        power = np.exp(energy - energy.max())
        return power / power.sum()


def train(model: LanguageModel, texts: list[str], label: np.ndarray, rate: float = 1.0, l1: float = 0.02,
          l2: float = 0.02, rounds: int = 2) -> None:
    """Fit the weights one text after another, then the temperature on every fifth text, which is left out."""
    rows = [model.vector(x) for x in texts]
    lead, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(rounds):
        for n, (found, value) in enumerate(rows):
            if n % 5 == 4:
                continue
            slope = model.chances(found, value)
            slope[label[n]] -= 1
            slope = value[:, None] * slope
            before = square[found]
            after = before + slope * slope
            lead[found] += slope - (np.sqrt(after) - np.sqrt(before)) / rate * model.weights[found]
            square[found] = after
            z = lead[found]
            model.weights[found] = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / (np.sqrt(after) / rate + 0.1 + l2), 0)
    kept = [n for n in range(len(rows)) if n % 5 == 4]
    if kept:
        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -sum(np.log(max(1e-12, model.chances(*rows[n])[label[n]])) for n in kept)
        model.temperature = min(np.geomspace(0.1, 4, 30), key=loss)


def document_frequency(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and the number of texts with any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found, _ = grams(text)
                total[found] += 1
                total[SLOTS] += len(found) > 0
        slot = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slot, "n": total[slot]})

    out = np.zeros(SLOTS + 1, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        out[row.slot] = row.n
    return out[:SLOTS], int(out[SLOTS])


def fit(docs: DataFrame, per_language: int = 800) -> LanguageModel | None:
    """Learn from ``docs(doc_id, text, lang)`` outside the held-out fifth.

    All their texts count for the n-gram statistics. The weights are fitted on
    about ``per_language`` texts of each language, those whose id hashes lowest.
    None if no row can teach.
    """
    known = docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("lang").isNotNull()
                        & F.col("text").rlike(r"\p{L}"))
    size = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not size:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in size.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.filter(place < share[F.col("lang")]).select("doc_id", "text", "lang").toPandas()
    sample = sample.assign(order=pd.util.hash_array(sample["doc_id"].to_numpy())).sort_values(["order", "lang", "text"])
    frequency, texts = document_frequency(known)
    languages = sorted(size)
    model = LanguageModel(languages, np.log((1 + texts) / (1 + frequency)) + 1, np.zeros((SLOTS, len(languages))))
    train(model, sample["text"].tolist(), np.array([languages.index(x) for x in sample["lang"]]))
    return model


def language(text: Column, model: LanguageModel | None) -> Column:
    """``lang`` and ``score`` of each text; ``und`` with score 0 for null and texts without letters."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, value = model.vector(text) if model else ((), ())
            chances = model.chances(found, value) if len(found) else None
            rows.append((UNKNOWN, 0.0) if chances is None else (model.languages[chances.argmax()], float(chances.max())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), fit(docs)).alias("x"))
            .select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score"))
