"""Toxicity by a linear classifier over character n-grams.

A feature is whether a text holds an n-gram, scaled by the n-gram's naive
Bayes log-count ratio: how much more often toxic texts hold it than others
do.  A logistic regression over the scaled features then weighs them (Wang and
Manning, "Baselines and Bigrams", 2012).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.labelled import labelled_sample
from ratioflow.llm.tables import saved
from ratioflow.llm.words import small_batches

#: Lengths of the n-grams in bytes.  An n-gram is held as its bytes in one number, exactly.
_GRAMS = (4, 5, 6)
_PIECE = 1 << 16
#: Each byte in lower case, or a space for ASCII characters other than letters and digits.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _all_grams(text: str | None):
    """The n-grams of a text with repeats, in arrays of bounded size: A-Z in
    lower case, each run of other characters than letters and digits as one
    space, with a space around the whole."""
    data = np.frombuffer((text or "").encode().translate(_FOLDED), dtype=np.uint8)
    again = np.zeros(len(data), dtype=bool)
    again[1:] = (data[1:] == 32) & (data[:-1] == 32)
    data = np.concatenate([[32], data[~again], [32]]).astype(np.uint8)
    for start in range(0, len(data), _PIECE):
        codes = data[start:start + _PIECE + max(_GRAMS) - 1].astype(np.uint64)
        gram = codes
        for n in range(2, max(_GRAMS) + 1):
            gram = (gram[:-1] << np.uint64(8)) | codes[n - 1:]
            if n in _GRAMS:
                yield gram


def grams(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text, sorted."""
    return np.unique(np.concatenate(list(_all_grams(text))))


def _slot(names: np.ndarray) -> np.ndarray:
    """A hash of 20 bits."""
    return (names * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


class ToxicityModel:
    """N-grams (sorted) with the weight that each adds to the logit of toxic."""

    def __init__(self, names: np.ndarray, weights: np.ndarray, base: float):
        self.names, self.weights, self.base = names, weights, base
        self.slots = np.zeros(1 << 20, dtype=bool)  # rules out most other n-grams before the search
        self.slots[_slot(names)] = True

    def found(self, text: str | None) -> np.ndarray:
        """Positions of the model's n-grams that the text holds."""
        if not len(self.names):
            return np.zeros(0, dtype=np.int64)
        held = np.concatenate([gram[self.slots[_slot(gram)]] for gram in _all_grams(text)])
        place = np.minimum(np.searchsorted(self.names, held), len(self.names) - 1)
        return np.unique(place[self.names[place] == held])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.base + self.weights[self.found(text)].sum(), -50, 50))))


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = 8000,
                   features: int = 5000, id_col: str = "doc_id",
                   text_col: str = "text") -> ToxicityModel:
    """A model fitted to at most ``most`` labelled documents (label 1: toxic).

    Keeps the ``features`` n-grams that tell most about the label by the
    log-likelihood ratio, which also ranks an n-gram high that few toxic texts
    and no others hold; the regression's penalty shrinks chance differences.
    The driver holds those and, for each sampled document, which of them it
    has.  Without labelled rows of both kinds, every score is the share of
    label 1, or 0 without any.
    """
    sample = saved(labelled_sample(docs, labels, label_col, most, id_col, text_col), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 50.0 if toxic else -50.0)

    def count(batches):
        for batch in small_batches(batches, max_bytes=2 << 20):
            for label in (0, 1):
                texts = batch.filter(pa.array(np.asarray(batch["label"]) == label))["text"].to_pylist()
                if texts:
                    names, counts = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names.view(np.int64)), pa.array(counts * label), pa.array(counts * (1 - label))],
                        ["name", "toxic", "clean"])

    counts = sample.mapInArrow(count, "name long, toxic long, clean long").groupBy("name").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.log((F.col("toxic") + 1) / (F.col("clean") + 1)) - float(np.log((toxic + 2) / (clean + 2))))
    best = (counts.select("name", ratio.alias("ratio"), _evidence(toxic, clean).alias("evidence"))
            .orderBy(F.desc("evidence"), "name").limit(features).collect())
    names = np.array([r["name"] for r in best], dtype=np.int64).view(np.uint64)
    order = np.argsort(names)
    names, ratios = names[order], np.array([r["ratio"] for r in best])[order]
    probe = ToxicityModel(names, ratios, 0.0)

    def find(batches):
        for batch in batches:
            held = [probe.found(t).astype("<i4").tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(held, pa.binary())], ["label", "held"])

    rows = sample.mapInArrow(find, "label int, held binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["held"])))
    weights, base = _regression(ratios, [np.frombuffer(r["held"], "<i4") for r in rows],
                                np.array([r["label"] for r in rows], dtype=np.float64))
    return ToxicityModel(names, weights * ratios, base)


def _evidence(toxic: int, clean: int):
    """Half the log-likelihood ratio of an n-gram's counts against independence
    of the label, less a term that all n-grams share."""
    def weighed(count):
        return F.when(count > 0, count * F.log(count)).otherwise(0.0)

    held = [F.col("toxic"), F.col("clean")]
    cells = [*held, toxic - held[0], clean - held[1]]
    both = held[0] + held[1]
    return sum(map(weighed, cells), F.lit(0.0)) - weighed(both) - weighed(toxic + clean - both)


def _regression(ratios: np.ndarray, held: list[np.ndarray], label: np.ndarray, penalty: float = 1e-3,
                steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression over scaled features by gradient steps with momentum."""
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.concatenate([*held, np.zeros(0, np.int32)]).astype(np.int64)
    weights, base = np.zeros(len(ratios)), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    speed, base_speed = np.zeros(len(ratios)), 0.0
    for _ in range(steps):
        logit = base + np.bincount(row, weights=(weights * ratios)[column], minlength=len(held))
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - label) / len(held)
        slope = np.bincount(column, weights=error[row], minlength=len(ratios)) * ratios + penalty * weights
        speed = 0.9 * speed - rate * slope
        base_speed = 0.9 * base_speed - rate * error.sum()
        weights, base = weights + speed, base + base_speed
    return weights, base


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """One row per document: id, score (0 to 1) and predicted (1 from
    ``threshold`` on).  A null or empty text scores as a text without any of
    the model's n-grams.  Other columns play no part."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most ``features`` n-grams

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (docs.mapInArrow(score, "id long, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
