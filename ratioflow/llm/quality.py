"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed to rows of an embedding table.  A
document is the mean of its rows, and a softmax over that mean gives its
class; both are learned together by stochastic gradient descent in numpy
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.labelled import labelled_sample
from ratioflow.llm.words import hashed_words, small_batches

_BITS = 18
_GRAMS = (3, 4)
_PIECE = 1 << 20


def _rows(text: str | None) -> Iterator[np.ndarray]:
    """Table rows of a text's words and of its character n-grams, as it spells
    them; a word that repeats the one before it also has row 0, whichever it
    is.  Long texts come in pieces, so memory stays bounded."""
    data = (text or "").encode()
    shift = np.uint64(64 - _BITS)
    for start in range(0, len(data), _PIECE):
        codes = np.frombuffer(data[start:start + _PIECE + max(_GRAMS) - 1], dtype=np.uint8).astype(np.uint64)
        for n in _GRAMS:
            count = min(len(codes) - n + 1, _PIECE)
            if count > 0:
                gram = np.full(count, n, dtype=np.uint64)
                for j in range(n):
                    gram = (gram << np.uint64(8)) | codes[j:j + count]
                yield ((gram * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)
    if data:
        words, _ = hashed_words(pa.array([data]))
        if len(words):
            yield (words >> shift).astype(np.int64)
            yield np.zeros(np.count_nonzero(words[1:] == words[:-1]), dtype=np.int64)


class SubwordClassifier:
    """Two classes over mean embeddings.  After :meth:`fit`, ``gain`` holds for
    each table row what it adds to the logit of label 1, so that scoring
    needs one number a feature."""

    def __init__(self, dimensions: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 1):
        self.dimensions, self.epochs, self.rate, self.seed = dimensions, epochs, rate, seed
        self.gain = np.zeros(1 << _BITS, dtype=np.float32)
        self.empty = 0.5  # the score of a text without features: how often label 1 occurs

    def fit(self, samples: list[tuple[int, np.ndarray, np.ndarray]]) -> SubwordClassifier:
        """``samples``: (label, distinct rows, their shares of the text)."""
        if not samples:
            return self
        rng = np.random.default_rng(self.seed)
        table = rng.uniform(-1, 1, (1 << _BITS, self.dimensions)).astype(np.float32) / self.dimensions
        output = np.zeros((2, self.dimensions), dtype=np.float32)
        steps, total = 0, self.epochs * len(samples)
        for _ in range(self.epochs):
            for i in rng.permutation(len(samples)):
                label, rows, shares = samples[i]
                rate = self.rate * (1 - steps / total)
                steps += 1
                if not len(rows):
                    continue
                mean = shares @ table[rows]
                logits = output @ mean
                odds = np.exp(logits - logits.max())
                error = odds / odds.sum()
                error[label] -= 1
                back = error @ output
                output -= rate * np.outer(error, mean)
                # Shares are scaled so that frequent rows move at the full rate.
                table[rows] -= np.outer(shares / shares.max(), rate * back)
        self.gain = table @ (output[1] - output[0])
        self.empty = float(np.mean([label for label, _, _ in samples]))
        return self

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for rows in _rows(text):
            total += float(self.gain[rows].sum(dtype=np.float64))
            count += len(rows)
        return 1 / (1 + float(np.exp(-np.clip(total / count, -50, 50)))) if count else self.empty


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = 4000,
                  id_col: str = "doc_id", text_col: str = "text") -> SubwordClassifier:
    """A classifier fitted to at most ``most`` labelled documents (label 1: good).

    Executors turn the texts into counted features; only those, some kilobytes
    a document, reach the driver.  Without labelled rows, every score is 0.5.
    """
    def count(batches):
        for batch in small_batches(batches, _PIECE):
            out = {"label": [], "rows": [], "shares": []}
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                sums = np.zeros(1 << _BITS, dtype=np.float32)
                for rows in _rows(text):
                    sums += np.bincount(rows, minlength=1 << _BITS)
                rows = np.flatnonzero(sums)
                out["label"].append(label)
                out["rows"].append(rows.astype("<i4").tobytes())
                out["shares"].append((sums[rows] / max(1.0, float(sums.sum()))).astype("<f4").tobytes())
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("label", pa.int32()), ("rows", pa.binary()), ("shares", pa.binary())]))

    sample = labelled_sample(docs, labels, label_col, most, id_col, text_col)
    counted = sample.mapInArrow(count, "label int, rows binary, shares binary").collect()
    counted.sort(key=lambda r: (r["label"], bytes(r["rows"]), bytes(r["shares"])))  # the same order in every run
    return SubwordClassifier().fit([(r["label"], np.frombuffer(r["rows"], "<i4"), np.frombuffer(r["shares"], "<f4"))
                                    for r in counted])


def score_quality(docs: DataFrame, model: SubwordClassifier, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """One row per document: id, score (0 to 1, of label 1) and predicted (1 from
    ``threshold`` on).  Null and empty texts score as label 1 is frequent in
    the training sample.  Other columns play no part."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one table of fixed size

    def score(batches):
        for batch in small_batches(batches, _PIECE):
            scores = [shared.value.score(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (docs.mapInArrow(score, "id long, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
