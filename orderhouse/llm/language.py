"""Language identification by error-correcting output codes.

Each language gets a codeword of bits, and one binary classifier per bit learns, from
the letter trigrams of all labelled documents, on which side of its bit a text lies
(naive Bayes log odds).  A second pass over the same documents measures how often each
classifier is right for each language.  Decoding compares the classifiers' margins with
every codeword, weights each bit by that measured reliability, and takes the codeword
with the least loss.  A text whose two best codewords are nearly as close is flagged.

Training sends only trigram counts per language to the driver, at most 2^18 for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAMS = 1 << 18
BLOCK = 1 << 20
EVIDENCE = 60        # trigrams that count as independent evidence, however long the text
AMBIGUOUS = 0.6

# Letter codes: 0 for all that isn't a letter, 1-26 for a-z, the rest for bytes of
# other letters.
_CODES = np.zeros(256, np.int32)
_CODES[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 37


def _grams(text: str) -> Iterator[np.ndarray]:
    """Trigram numbers of a text in bounded blocks; those of bare gaps are left out."""
    for at in range(0, len(text), BLOCK):
        part = " " + text[max(0, at - 2):at + BLOCK].lower() + " "
        codes = _CODES[np.frombuffer(part.encode(), np.uint8)]
        grams = codes[:-2] << 12 | codes[1:-1] << 6 | codes[2:]
        yield grams[codes[1:-1] > 0]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 for each class, rows and columns well apart.

    Up to seven classes take the exhaustive code; more take the columns of a dense
    code drawn with a fixed seed, about ten bits for each doubling of the classes.
    """
    if classes < 2:
        return np.ones((classes, 1), np.int8)
    if classes <= 7:
        columns = [(1, *rest) for rest in product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(columns, np.int8).T
    rng, best = np.random.default_rng(7), None
    bits = 10 * int(np.ceil(np.log2(classes)))
    for _ in range(200):
        code = np.where(rng.random((classes, bits)) < 0.5, -1, 1).astype(np.int8)
        code = code[:, np.abs(code.sum(0)) < classes]
        gram = code.astype(np.int32) @ code.T.astype(np.int32)
        apart = (code.shape[1] - gram[~np.eye(classes, dtype=bool)].max()) / 2
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """Log odds of each trigram for each bit, the codewords and the bits' weights."""

    names: list[str]
    odds: np.ndarray      # trigrams x bits
    code: np.ndarray      # languages x bits
    weight: np.ndarray    # languages x bits, each row sums to 1

    def margins(self, text: str) -> np.ndarray:
        total, count = np.zeros(self.odds.shape[1]), 0
        for grams in _grams(text):
            total += self.odds[grams].sum(0, dtype=np.float64)
            count += len(grams)
        return total / max(count, 1) * min(count, EVIDENCE)

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether another codeword is nearly as close."""
        if not self.names or not has_letter(text):
            return UNKNOWN, 0.0, False
        loss = (self.weight * np.logaddexp(0, -self.code * self.margins(text))).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(chance.argmax())
        return self.names[best], float(chance[best]), bool(chance[best] < AMBIGUOUS)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language over a whole task."""
    counts: dict[str, np.ndarray] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def add(lang: str) -> None:
        counts.setdefault(lang, np.zeros(GRAMS, np.int64))
        counts[lang] += np.bincount(np.concatenate(waiting.pop(lang)), minlength=GRAMS)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for grams in _grams(text.as_py()):
                waiting.setdefault(lang, []).append(grams)
                if sum(map(len, waiting[lang])) > BLOCK or len(waiting[lang]) > 500:
                    add(lang)
    for lang in list(waiting):
        add(lang)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
             pa.array(own[seen])], ["lang", "gram", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row that has both a text and a language.

    A language of which no text has a letter isn't learned.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"),
                           F.col(text).alias("text")).dropna()
    table = (rows.mapInArrow(_gram_counts, "lang string, gram int, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((len(names), GRAMS))
    places = np.searchsorted(names, table["lang"].to_pylist()) if names else []
    counts[places, table["gram"].to_numpy()] = table["n"].to_numpy()
    code = codewords(len(names))
    odds = np.zeros((GRAMS, code.shape[1]), np.float32)
    used = np.flatnonzero(counts.sum(0))
    if len(names) > 1:
        share = (counts[:, used] + 0.5) / (counts[:, used].sum(1, keepdims=True)
                                           + 0.5 * len(used))
        for bit, column in enumerate(code.T):
            odds[used, bit] = np.log(share[column > 0].mean(0) / share[column < 0].mean(0))
    model = LanguageModel(names, odds, code, np.full(code.shape, 1 / code.shape[1]))
    return _weighted(model, rows) if len(names) > 1 else model


def _weighted(model: LanguageModel, rows: DataFrame) -> LanguageModel:
    """Weigh each bit of each codeword by how often its classifier is right there."""
    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, seen = np.zeros(model.code.shape), np.zeros(len(model.names))
        place = {name: i for i, name in enumerate(model.names)}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if (own := place.get(lang)) is None:  # none of its texts has a letter
                    continue
                hits[own] += model.margins(text.as_py()) * model.code[own] > 0
                seen[own] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(seen)), pa.int32()), pa.array(seen), pa.array(hits.tolist())],
            ["lang", "seen", "hits"])

    bits = model.code.shape[1]
    found = (rows.mapInArrow(right, "lang int, seen double, hits array<double>")
             .groupBy("lang").agg(F.sum("seen").alias("seen"),
                                  *(F.sum(F.col("hits")[b]).alias(f"b{b}") for b in range(bits)))
             .orderBy("lang").collect())
    rate = np.array([[row[f"b{b}"] / row["seen"] for b in range(bits)] for row in found])
    rate = np.maximum(rate, 1e-3)
    return LanguageModel(model.names, model.odds, model.code, rate / rate.sum(1, keepdims=True))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each text.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every text
    if no language was learned.
    """
    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.decode(text.as_py()) for text in batch]
            lang, score, ambiguous = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(ambiguous, pa.bool_())], ["lang", "score", "ambiguous"])

    return predict(text)
