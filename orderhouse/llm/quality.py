"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label.  Every passage is encoded from its
letter shapes and repetitions, gated attention weighs the passages, and a logistic layer
scores the weighted passage representation.  All weights are learned together from
document labels, so the attention finds the passages that decide a label.

The model is fitted on whole texts of a bounded number of labelled documents (``sample``).
Scoring reads whole texts, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.tokens import slices

PASSAGE_WORDS = 48
_KINDS = 16
FEATURES = _KINDS * _KINDS + 4


def _kinds_of_bytes() -> np.ndarray:
    """A shape class for every byte: letters by case, digits and groups of signs."""
    kinds = np.full(256, 15, np.int32)
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".",
              ",", "!?", "'\"`", "()[]{}", "|", "#", "$%&*@^~=+", "<>/\\_", "-:;"]
    for kind, letters in enumerate(groups):
        kinds[[ord(c) for c in letters]] = kind
    kinds[128:] = 14
    return kinds


_KIND = _kinds_of_bytes()


def passages(text: str) -> Iterator[np.ndarray]:
    """Feature rows of the text's passages, in bounded blocks; none for a text without words.

    Features are the frequencies of neighbouring shape classes (as square roots), the
    shares of distinct and of repeated neighbouring words, word length and word count.
    """
    for part in slices(text):
        words = part.split()
        if not words:
            continue
        groups = [words[i:i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)]
        raw = [(" ".join(group) + " ").encode() for group in groups]
        sizes = np.array([len(r) for r in raw])
        kinds = _KIND[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)) * _KINDS * _KINDS, sizes)[:-1]
        pairs = np.bincount(owner + kinds[:-1] * _KINDS + kinds[1:],
                            minlength=len(raw) * _KINDS * _KINDS).reshape(len(raw), -1)
        count = np.array([len(group) for group in groups])
        distinct = np.array([len(set(group)) for group in groups])
        again = np.array([sum(map(str.__eq__, group, group[1:])) for group in groups])
        yield np.column_stack([np.sqrt(pairs / sizes[:, None]), distinct / count, again / count,
                               np.minimum(sizes / count / 20, 2), np.log1p(count) / 4]
                              ).astype(np.float32)


@dataclass
class QualityModel:
    """Weights of encoder (E, e), attention (V, U, w) and score (c, b)."""

    weights: dict[str, np.ndarray]

    def score(self, text: str | None) -> float:
        """Probability of label 1; passages are weighed as they stream by."""
        w = self.weights
        top, total, bag = -np.inf, 0.0, np.zeros(len(w["c"]))
        for features in passages(text or "") if (text or "").strip() else [
                np.zeros((1, FEATURES), np.float32)]:
            coded, _, _, attention = _encode(w, features)
            high = max(top, float(attention.max()))
            share = np.exp(attention - high)
            scale = np.exp(top - high)
            bag = bag * scale + share @ coded
            total = total * scale + float(share.sum())
            top = high
        return float(_sigmoid(bag / total @ w["c"] + w["b"][0]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _encode(w: dict[str, np.ndarray], features: np.ndarray) -> tuple[np.ndarray, ...]:
    coded = np.tanh(features @ w["E"] + w["e"])
    tone, gate = np.tanh(coded @ w["V"]), _sigmoid(coded @ w["U"])
    return coded, tone, gate, (tone * gate) @ w["w"]


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray,
               labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean log loss over bags; ``starts`` is the first passage row of each bag."""
    coded, tone, gate, attention = _encode(w, x)
    bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
    share = np.exp(attention - np.maximum.reduceat(attention, starts)[bag])
    share /= np.add.reduceat(share, starts)[bag]
    pooled = np.add.reduceat(share[:, None] * coded, starts)
    off = (_sigmoid(pooled @ w["c"] + w["b"][0]) - labels) / len(labels)
    pull = (off[:, None] * w["c"])[bag]
    benefit = (coded * pull).sum(1)
    d_att = share * (benefit - np.add.reduceat(share * benefit, starts)[bag])
    d_tone = d_att[:, None] * w["w"] * gate * (1 - tone ** 2)
    d_gate = d_att[:, None] * w["w"] * tone * gate * (1 - gate)
    d_coded = (share[:, None] * pull + d_tone @ w["V"].T + d_gate @ w["U"].T) * (1 - coded ** 2)
    return {"E": x.T @ d_coded, "e": d_coded.sum(0), "V": coded.T @ d_tone,
            "U": coded.T @ d_gate, "w": (tone * gate).T @ d_att, "c": pooled.T @ off,
            "b": np.array([off.sum()])}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, size: int = 32,
        seed: int = 5) -> QualityModel:
    """Train on bags of passage features by Adam; without bags every text scores 0.5."""
    rng = np.random.default_rng(seed)
    shapes = {"E": (FEATURES, size), "e": (size,), "V": (size, 16), "U": (size, 16), "w": (16,),
              "c": (size,), "b": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (k not in "ebc") for k, s in shapes.items()}
    mean = {k: np.zeros(s) for k, s in shapes.items()}
    square = {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for _ in range(epochs if bags else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            chosen = order[at:at + 64]
            sizes = [len(bags[i]) for i in chosen]
            x = np.concatenate([bags[i] for i in chosen]).astype(np.float64)
            found = _gradients(w, x, np.cumsum([0, *sizes[:-1]]), labels[chosen])
            step += 1
            for k, g in found.items():
                g = g + 1e-5 * w[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                w[k] -= 0.005 * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(w)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            found = [*passages(text.as_py() or "")] or [np.zeros((1, FEATURES), np.float32)]
            rows.append(np.concatenate(found).astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())],
                                         ["label", "features"])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          label: str = "quality", sample: int = 4096) -> QualityModel:
    """Fit on up to ``sample`` labelled documents, picked by the hash of their key.

    Rows without key or label are left out, and a key labelled several times counts with
    its mean label.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label")
                          ).dropna().groupBy("_key").agg(F.avg("label").alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    few = F.broadcast(known.filter(F.pmod(F.xxhash64("_key"), F.lit(1_000_000))
                                   < int(share * 1_000_000)).limit(sample))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(few, "_key").select("label", "text")
            .mapInArrow(_sample_features, "label double, features binary")
            .limit(sample).toArrow())
    bags = [np.frombuffer(x, np.float16).reshape(-1, FEATURES)
            for x in rows["features"].to_pylist()]
    return fit(bags, rows["label"].to_numpy())


def quality(text: Column | str, model: QualityModel) -> Column:
    """Score of each text from 0 to 1; null, empty and blank texts get one common score."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return score(text)
