"""Text quality by attention over passages.

A text is cut into passages, each described by the make-up of its characters.
A small network, trained on texts marked good or bad, gives every passage a
gated attention weight and judges the weighted mean of the passages. So a long
text with one telling part can be judged by that part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelstats.llm.labelled import bounded_sample, held_out

PASSAGE = 512  # bytes
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n\r\t\v\f", ".", ",",
           "!?", "|", "#$%&*", "\"'`()-:;", "/\\<>=@_^~+[]{}"]


def _class_table() -> np.ndarray:
    """The class of each byte value; the last but one holds bytes of non-ASCII characters."""
    table = np.full(256, len(CLASSES) + 1)
    table[128:] = len(CLASSES)
    for number, members in enumerate(CLASSES):
        table[list(members.encode())] = number
    return table.astype(np.uint8)


KIND = _class_table()
KINDS = len(CLASSES) + 2
FEATURES = KINDS + 5
#: A random number for each byte but white space; their sum tells a word's letters.
MARK = np.where((KIND == 3) | (KIND == 4), 0, np.random.default_rng(1).integers(1, 1 << 50, 256))


def describe(text: str | None) -> np.ndarray:
    """One row of features for each passage of the whole text; one row of zeros without text.

    Shares of the character classes, of repeated bytes, of capitals after
    capitals and of symbols after letters, the share of words with the letters
    of the word before, and the mean length of words.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if not len(data):
        return np.zeros((1, FEATURES), dtype=np.float32)
    count = max(1, round(len(data) / PASSAGE))
    edge = np.linspace(0, len(data), count + 1).astype(np.int64)
    size = np.diff(edge)
    kind = KIND[data]
    passage = np.repeat(np.arange(count), size)
    shares = np.bincount(passage * KINDS + kind, minlength=count * KINDS).reshape(count, KINDS)
    before, after = kind[:-1], kind[1:]
    pairs = [data[1:] == data[:-1], (before == 0) & (after == 0), (before <= 1) & (after >= 5) & (after <= 11)]
    follow = [np.bincount(passage[1:][found], minlength=count) for found in pairs]
    space = MARK[data] == 0
    begin = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if len(begin) > 1:
        letters = np.add.reduceat(MARK[data], begin)
        again = np.bincount(passage[begin[1:]][letters[1:] == letters[:-1]], minlength=count)
        follow.append(again * size / np.maximum(1, np.bincount(passage[begin], minlength=count)))
    else:
        follow.append(np.zeros(count))
    words = size / (shares[:, 3] + shares[:, 4] + 1)
    return np.column_stack([shares / size[:, None], *(x / size for x in follow),
                            np.log(words) / 5]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class AttentionModel:
    """Gated attention over passages. ``weights`` holds the trained arrays."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the texts whose first passages are at ``start``."""
        w, size = self.weights, np.diff(np.r_[start, len(passages)])
        x = (passages - self.mean) / self.scale
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(code @ w["content"]), sigmoid(code @ w["gate"])
        energy = (content * gate) @ w["attend"]
        power = np.exp(energy - np.repeat(np.maximum.reduceat(energy, start), size))
        attention = power / np.repeat(np.add.reduceat(power, start), size)
        pooled = np.add.reduceat(attention[:, None] * code, start)
        return {"x": x, "code": code, "content": content, "gate": gate, "attention": attention,
                "pooled": pooled, "score": sigmoid(pooled @ w["judge"] + w["judge_bias"][0])}

    def gradient(self, passages: np.ndarray, start: np.ndarray, label: np.ndarray,
                 decay: float) -> dict[str, np.ndarray]:
        """Slope of the mean cross-entropy, with ``decay`` times the weights."""
        w, f, size = self.weights, self.forward(passages, start), np.diff(np.r_[start, len(passages)])
        error = (f["score"] - label) / len(label)
        pooled = np.repeat(error[:, None] * w["judge"], size, axis=0)
        weight = (pooled * f["code"]).sum(axis=1)
        centre = np.add.reduceat(f["attention"] * weight, start)
        energy = f["attention"] * (weight - np.repeat(centre, size))
        content = energy[:, None] * w["attend"] * f["gate"] * (1 - f["content"] ** 2)
        gate = energy[:, None] * w["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
        code = f["attention"][:, None] * pooled + content @ w["content"].T + gate @ w["gate"].T
        code *= 1 - f["code"] ** 2
        slope = {"encode": f["x"].T @ code, "encode_bias": code.sum(axis=0),
                 "content": f["code"].T @ content, "gate": f["code"].T @ gate,
                 "attend": energy @ (f["content"] * f["gate"]),
                 "judge": error @ f["pooled"], "judge_bias": np.array([error.sum()])}
        return {k: v + decay * w[k] for k, v in slope.items()}


def train(texts: list[np.ndarray], label: np.ndarray, width: int = 16, steps: int = 500,
          rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> AttentionModel:
    """Fit by Adam over all given texts at once. Equal input gives an equal model."""
    passages = np.concatenate(texts).astype(np.float64)
    start = np.cumsum([0, *map(len, texts[:-1])])
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = AttentionModel(passages.mean(axis=0), passages.std(axis=0) + 1e-3, {
        "encode": draw(FEATURES, width), "encode_bias": np.zeros(width), "content": draw(width, width),
        "gate": draw(width, width), "attend": draw(width), "judge": draw(width), "judge_bias": np.zeros(1)})
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        for k, slope in model.gradient(passages, start, label, decay).items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = 4000) -> AttentionModel:
    """Train on ``docs(doc_id, text)`` with ``labels(doc_id, quality)``.

    Learns from at most ``most`` labelled documents outside the held-out fifth,
    chosen by the hash of their id. Only their features come to the driver.
    Without both kinds of label every text gets the same score, the share of
    good labels (one half without any).
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").filter(~held_out(F.col("doc_id")))
    chosen = bounded_sample(known.select("doc_id", "quality").distinct(), F.col("doc_id"), most)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(x).ravel() for x in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("quality").cast("double"), features("text").alias("features")).toPandas())
    rows = rows.sort_values(["doc_id", "quality"], kind="stable")
    label = rows["quality"].to_numpy()
    if len(set(label)) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        flat = train([np.zeros((1, FEATURES))], np.array([share]), steps=0)
        flat.weights["judge"] = np.zeros_like(flat.weights["judge"])
        flat.weights["judge_bias"] = np.array([np.log(share / (1 - share))])
        return flat
    return train([np.asarray(x).reshape(-1, FEATURES) for x in rows["features"]], label)


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Score of each text from 0 to 1; higher means that a good label is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for at in range(0, len(texts), 500):
                part = [describe(x) for x in texts.iloc[at:at + 500]]
                start = np.cumsum([0, *map(len, part[:-1])])
                out.append(model.forward(np.concatenate(part), start)["score"])
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str, accept: float = 0.3) -> DataFrame:
    """Judge all documents: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of ``accept`` on. Null and empty texts are
    scored like any other.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))


def acceptable(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept``; columns stay as they are."""
    return docs.filter(quality_score(F.col("text"), fit(docs, labels)) >= accept)
