"""Cross-entropy difference: how much a document reads like a target corpus.

Two bigram models share one vocabulary and one smoothing: one of the target
texts, one of all documents, whose counts are scaled to the target's size.  A
document's score is its mean loss per word under the first less that under
the second (Moore and Lewis, "Intelligent Selection of Language Model Training
Data", 2010).

With additive smoothing, a word's loss is a sum of one term for its bigram and
one for the word before it, and each needs only the two counts of that n-gram.
So every document sends its distinct n-grams, packed, to the task that
counts their share of the hash range, and gets partial sums back.  N-grams
that many documents hold would crowd one task: they are counted first, in
partial sums, and scored where the document is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.tables import saved
from ratioflow.llm.words import chain, hashed_words, mix, small_batches

_KEY_BITS = 52  # of an n-gram's hash, beside 12 bits for the document's number in its batch
_KEY = np.uint64((1 << _KEY_BITS) - 1)
_WORDS = 4_000_000  # distinct words that a task holds before it passes them on
_NO_ID = -(1 << 63)  # stands for a null id among packed ones
_ENTRIES = 2_000_000  # n-grams that one task counts at a time
_BINARY = ("ids", "words", "sums", "documents", "grams", "counts")
_PACKED = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("is_target", pa.bool_()),
                     *((name, pa.binary()) for name in _BINARY)])
_PARTIAL = pa.schema([f for f in _PACKED if f.name in ("batch", "ids", "words", "sums", "documents")])


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document << 52 | n-gram, occurrences, words of each document, all words).  The
    lowest bit of an n-gram is 1 for a bigram and 0 for a word, or the start of
    a text, that another word follows."""
    words, offsets = hashed_words(texts)
    sizes = np.diff(offsets)
    before = np.r_[np.uint64(0), words[:-1]].astype(np.uint64)[:len(words)]
    before[offsets[:-1][sizes > 0]] = 0
    document = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(_KEY_BITS)
    bigrams = (chain(before, words) >> np.uint64(12)) | np.uint64(1)
    contexts = (mix(before + np.uint64(1)) >> np.uint64(12)) & ~np.uint64(1)
    grams, counts = np.unique(np.concatenate([document | bigrams, document | contexts]), return_counts=True)
    return grams, counts, sizes, words


class _Losses:
    """The loss difference that an n-gram adds at each occurrence."""

    def __init__(self, target_words: int, all_words: int, vocabulary: int, smoothing: float):
        self.scale = target_words / max(1, all_words)
        self.smoothing, self.spread = smoothing, smoothing * vocabulary

    def __call__(self, grams, in_target, in_all):
        bigram = (grams & np.uint64(1)).astype(bool)
        extra = np.where(bigram, self.smoothing, self.spread)
        difference = np.log(in_all * self.scale + extra) - np.log(in_target + extra)
        return np.where(bigram, difference, -difference)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             target_text_col: str = "text", smoothing: float = 0.01,
                             common: float = 0.01) -> DataFrame:
    """One row per document id: n_words and difference, the mean loss per word
    (nats) under the target model less that under the model of all ``docs``;
    the lower, the more like the target.

    A text without words, or null, has a null difference; rows that repeat an
    id are scored as one document, and so are all rows without one.  ``common``:
    share of documents from which on an n-gram is counted ahead, judged on a
    sample of some 4,000; it doesn't change the scores.  Other columns play no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    target = target.select(F.lit(None).cast("long").alias("id"), F.col(target_text_col).alias("text"))

    sample = docs.sample(min(1.0, 4000 / max(1, docs.count())), seed=1)
    held = sample.mapInArrow(_held, "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("n"))
    # Texts have a bounded mean number of n-grams, so at most that number / ``common`` pass.
    known = np.array([r[0] for r in held.where(F.col("n") >= max(2, common * sample.count())).select("gram").collect()],
                     dtype=np.int64)
    known = np.sort(known).view(np.uint64)

    counts = "kind int, gram long, in_target long, in_all long"
    counted = (docs.mapInArrow(_counter(known, False), counts).union(target.mapInArrow(_counter(known, True), counts))
               .groupBy("kind", "gram").agg(F.sum("in_target").alias("in_target"), F.sum("in_all").alias("in_all")))
    counted = saved(counted, "common-grams")
    found = {(r["kind"], r["gram"]): (r["in_target"], r["in_all"]) for r in counted.where("kind < 2").collect()}
    target_words, all_words = found.pop((0, 0), (0, 0))
    losses = _Losses(target_words, all_words, max(1, counted.where("kind = 2").count()), smoothing)
    both = np.array([found.get((1, int(g)), (0, 0)) for g in known], dtype=np.float64).reshape(-1, 2)
    known_losses = losses(known, both[:, 0], both[:, 1])

    buckets = 1 + (target_words + all_words) * 3 // 2 // _ENTRIES
    schema = "bucket int, batch long, is_target boolean, " + ", ".join(f"{name} binary" for name in _BINARY)
    packed = (docs.mapInArrow(_packer(known, known_losses, buckets, False), schema)
              .union(target.mapInArrow(_packer(known, known_losses, buckets, True), schema)))
    partial = packed.groupBy("bucket").applyInArrow(
        _scorer(losses), "batch long, ids binary, words binary, sums binary, documents binary")
    return (partial.groupBy("batch").applyInArrow(_summed, "id long, words long, sum double")
            .groupBy("id").agg(F.sum("words").alias("n_words"), F.sum("sum").alias("sum"))
            .select(F.nullif("id", F.lit(_NO_ID)).alias(id_col), "n_words",
                    F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("difference")))


def _held(batches):
    for batch in small_batches(batches):
        grams, n = np.unique(_grams(batch["text"])[0] & _KEY, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "documents"])


def _place(known: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each n-gram stands in ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=bool)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return place, known[place] == grams


def _counter(known: np.ndarray, is_target: bool):
    """Counts by task: kind 0 all words, 1 the common n-grams, 2 the distinct words."""
    def rows(kinds, grams, values):
        none = np.zeros(len(values), dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(kinds.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(values if is_target else none),
             pa.array(none if is_target else values)], ["kind", "gram", "in_target", "in_all"])

    def vocabulary(words):
        distinct = np.unique(np.concatenate(words))
        return rows(np.full(len(distinct), 2), distinct, np.ones(len(distinct), dtype=np.int64))

    def count(batches):
        total, sums, words = 0, np.zeros(len(known), dtype=np.int64), []
        for batch in small_batches(batches):
            grams, counts, sizes, own = _grams(batch["text"])
            total += int(sizes.sum())
            grams &= _KEY
            place, is_known = _place(known, grams)
            sums += np.bincount(place[is_known], weights=counts[is_known], minlength=len(known)).astype(np.int64)
            words.append(np.unique(own))
            if sum(map(len, words)) > _WORDS:
                yield vocabulary(words)
                words = []
        if words:
            yield vocabulary(words)
        yield rows(np.repeat([0, 1], [1, len(known)]), np.concatenate([np.zeros(1, dtype=np.uint64), known]),
                   np.concatenate([[total], sums]))
    return count


def _packer(known: np.ndarray, known_losses: np.ndarray, buckets: int, is_target: bool):
    """For each bucket of the hash range, a batch's n-grams; and, beside them,
    its documents with the sums of their common n-grams."""
    def pack(batches):
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(small_batches(batches)):
            grams, counts, sizes, _ = _grams(batch["text"])
            place, is_known = _place(known, grams & _KEY)
            rows = []
            if not is_target:
                document = (grams[is_known] >> np.uint64(_KEY_BITS)).astype(np.int64)
                sums = np.bincount(document, weights=(known_losses[place] * counts)[is_known], minlength=len(sizes))
                rows.append({"bucket": (first + number) % buckets, "sums": sums.astype("<f8").tobytes(),
                             "ids": np.asarray(batch["id"].fill_null(_NO_ID)).astype("<i8").tobytes(),
                             "words": sizes.astype("<i8").tobytes()})
            grams, counts = grams[~is_known], counts[~is_known]
            bucket = ((grams & _KEY) >> np.uint64(1)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            borders = np.searchsorted(bucket[order], np.arange(buckets + 1))
            grams, counts = grams[order], np.minimum(counts[order], 0xFFFFFFFF).astype("<u4")
            rows += [{"bucket": b, "grams": grams[start:end].tobytes(), "counts": counts[start:end].tobytes()}
                     for b, (start, end) in enumerate(zip(borders[:-1], borders[1:])) if end > start]
            yield pa.RecordBatch.from_pylist([{"batch": first + number, "is_target": is_target, **row} for row in rows],
                                             schema=_PACKED)
    return pack


def _scorer(losses: _Losses):
    """The loss differences of a bucket's n-grams, summed for each document of each batch."""
    def score(table):
        rows = table.select(["batch", "is_target", "ids", "words", "sums"]).to_pylist()
        grams = [np.frombuffer(g.as_py() or b"", dtype="<u8") for g in table["grams"]]
        counts = np.concatenate([np.frombuffer(c.as_py() or b"", dtype="<u4") for c in table["counts"]])
        is_target = np.repeat([r["is_target"] for r in rows], [len(g) for g in grams])
        distinct, place = np.unique(np.concatenate(grams) & _KEY, return_inverse=True)
        in_target = np.bincount(place, weights=counts * is_target, minlength=len(distinct))
        in_all = np.bincount(place, weights=counts * ~is_target, minlength=len(distinct))
        each = losses(distinct, in_target, in_all)[place] * counts
        out, start = [], 0
        for row, own in zip(rows, grams):
            end = start + len(own)
            if row["ids"] is not None:
                out.append({name: row[name] for name in ("batch", "ids", "words", "sums")})
            elif not row["is_target"]:
                document = (own >> np.uint64(_KEY_BITS)).astype(np.int64)
                held = np.unique(document)
                out.append({"batch": row["batch"], "documents": held.astype("<u2").tobytes(),
                            "sums": np.bincount(document, weights=each[start:end])[held].astype("<f8").tobytes()})
            start = end
        return pa.Table.from_pylist(out, schema=_PARTIAL)
    return score


def _summed(table):
    """The documents of one batch with the sums over all buckets."""
    rows = table.to_pylist()
    home = next(r for r in rows if r["ids"] is not None)
    total = np.frombuffer(home["sums"], "<f8").copy()
    for row in sorted((r for r in rows if r["ids"] is None), key=lambda r: r["sums"]):  # the same order in every run
        total[np.frombuffer(row["documents"], "<u2")] += np.frombuffer(row["sums"], "<f8")
    return pa.table({"id": np.frombuffer(home["ids"], "<i8"), "words": np.frombuffer(home["words"], "<i8"), "sum": total})
