"""Alignment of the tokens that two tokenizers make of the same text.

Two tokens overlap if they share a byte.  Every token points to the token,
among those it overlaps, that reaches farthest to the right; following pointers
leads to the last token of a run of overlapping ones.  All pointers are doubled
at once until none moves, and tokens with one end form a group.  A group is the
shortest stretch of text that both tokenizers cut out whole.

Neither tokenizer joins text across a single space between two other characters.
So each distinct piece between such spaces is encoded and aligned once for many
documents.  A worker does so for some pieces, then for some documents at a time,
and keeps little besides the names and links of the pieces.  How many documents hold a pair of linked tokens is counted by Spark,
over one row for each pair and batch of documents.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.tables import saved
from ratioflow.llm.words import small_batches

_BREAK = re.compile(r"(?<=\S) (?=\S)")
_SENTENCE = 1 << 15  # characters that a tokenizer gets at a time
_BATCH = 4 << 20  # bytes of text whose distinct pieces are found at a time
_TEXTS = 1 << 14  # pieces of text that are aligned at a time
_PLACES = 1 << 16  # pieces whose links are added up at a time, unless one document has more
_MARKS = np.array([",", "|", ";", ""], dtype=object)
_ROW = pa.schema([("batch", pa.int64()), ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                  ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                  ("places", pa.binary()), ("times", pa.binary()),
                  ("a", pa.int32()), ("b", pa.int32()), ("place", pa.int32()), ("documents", pa.int64())])
_ROW_TYPE = ("batch long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "places binary, times binary, a int, b int, place int, documents long")


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), which puts a space
    before every text.  Both give token ids and the bytes that each id stands for."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write the bytes that don't print as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.bytes_a = [bytes(shown[c] for c in self.a.id_to_token(i)) if all(c in shown for c in self.a.id_to_token(i))
                        else self.a.id_to_token(i).encode() for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.bytes_a, self.bytes_b)]
        self.numbers = np.array([str(i) for i in range(max(map(len, self.sizes)))], dtype=object)
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the piece tokenizer joins text across spaces")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        found = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return [e.ids for e in found], self.b.encode(texts, num_threads=1)

    def tokens(self, texts: list[str]) -> tuple[_Side, _Side, np.ndarray]:
        """The tokens of each text by A and by B, and which texts both give back byte for byte."""
        faithful = np.ones(len(texts), dtype=bool)
        ids, ends = ([], []), ([], [])
        first = size = offset = 0

        def add(some: list[str], start: int) -> None:
            """Encode texts as one; if it doesn't come back whole, each by itself."""
            nonlocal offset
            joined = " ".join(some)
            whole = b" " + joined.encode()
            found = [side[0] for side in self.encode([joined])]
            if all(b"".join(map(table.__getitem__, side)) == whole
                   for table, side in zip((self.bytes_a, self.bytes_b), found)):
                for k in (0, 1):
                    ids[k].append(np.array(found[k], dtype=np.int64))
                    ends[k].append(offset + np.cumsum(self.sizes[k][ids[k][-1]]))
            elif len(some) > 1:
                for at, text in enumerate(some, start):
                    add([text], at)
                return
            else:
                faithful[start] = False
            offset += len(whole)

        # White space at the edge of a text would run together with the space that joins it to the next.
        edged = [text != text.strip() for text in texts]
        for i, text in enumerate(texts):
            size += len(text)
            if size >= _SENTENCE or i == len(texts) - 1 or edged[i] or edged[i + 1]:
                add(texts[first:i + 1], first)
                first, size = i + 1, 0
        borders = np.cumsum([len(t.encode()) + 1 for t in texts]) if texts else np.zeros(0, dtype=np.int64)
        sides = [_Side(np.concatenate(i or [np.zeros(0, np.int64)]), np.concatenate(e or [np.zeros(0, np.int64)]), borders)
                 for i, e in zip(ids, ends)]
        return *sides, faithful


class _Side:
    """Tokens of one tokenizer over many texts laid end to end."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, borders: np.ndarray):
        self.ids, self.ends = ids, ends
        self.text = np.searchsorted(borders, ends)  # the text that each token lies in


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, its group: the last token of B in it.
    Tokens are given by where they end, and both sides cover the same bytes."""
    if not len(ends_a):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Nodes: tokens of B, then those of A.
    last_b = np.searchsorted(ends_b, ends_a)  # holds the last byte of each token of A
    last_a = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_b))
    farther = np.where(ends_a[last_a] > ends_b, len(ends_b) + last_a, own)
    pointer = np.concatenate([farther, np.where(ends_b[last_b] >= ends_a, last_b, 0)])
    while True:
        doubled = pointer[pointer]
        if np.array_equal(doubled, pointer):
            return pointer[len(ends_b):], pointer[:len(ends_b)]
        pointer = doubled


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and count."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before - starts, counts)


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, occurrences) of the distinct ids of each group, in order."""
    keys, times = np.unique(group << 20 | ids, return_counts=True)
    return keys >> 20, keys & ((1 << 20) - 1), times


class _Part:
    """Some texts with their tokens, groups and links."""

    def __init__(self, pair: TokenizerPair, texts: list[str]):
        a, b, self.faithful = pair.tokens(texts)
        group_a, group_b = groups(a.ends, b.ends)
        size = len(texts)
        self.n_a, self.n_b = np.bincount(a.text, minlength=size), np.bincount(b.text, minlength=size)
        self.n_groups = np.bincount(b.text[np.unique(group_b)], minlength=size)
        self.names = self._named(pair.numbers, a, b, group_a, group_b, size)

        # Within a group, each distinct token of A meets each distinct token of B.
        in_a, id_a, times_a = _counted(group_a, a.ids)
        in_b, id_b, times_b = _counted(group_b, b.ids)
        start, end = np.searchsorted(in_b, in_a), np.searchsorted(in_b, in_a, side="right")
        left, right = np.repeat(np.arange(len(in_a)), end - start), _ranges(start, end - start)
        # Links are in order of their groups and so of their texts.
        self.links, self.link_times = id_a[left] << 32 | id_b[right], times_a[left] * times_b[right]
        self.n_pairs = np.bincount(b.text[in_a[left]], minlength=size)

    @staticmethod
    def _named(numbers, a, b, group_a, group_b, size) -> list[str]:
        """The groups of each text, as "a1,a2|b1;a3|b2,b3"."""
        ids, group = np.concatenate([a.ids, b.ids]), np.concatenate([group_a, group_b])
        is_b = np.repeat([0, 1], [len(a.ids), len(b.ids)])
        order = np.argsort(group * 2 + is_b, kind="stable")
        ids, group, is_b = ids[order], group[order], is_b[order]
        text = b.text[group]
        changes = lambda x: np.r_[x[1:] != x[:-1], True]
        parts = np.empty(2 * len(ids), dtype=object)
        parts[::2] = numbers[ids]
        parts[1::2] = _MARKS[np.where(changes(text), 3, np.where(changes(group), 2, changes(is_b)))]
        parts, borders = parts.tolist(), (2 * np.searchsorted(text, np.arange(size + 1))).tolist()
        return ["".join(parts[start:end]) for start, end in zip(borders[:-1], borders[1:])]


class _Aligned:
    """Distinct texts with the names of their groups and their links."""

    def __init__(self, pair: TokenizerPair, texts: list[str]):
        parts = [_Part(pair, texts[i:i + _TEXTS]) for i in range(0, max(1, len(texts)), _TEXTS)]
        whole = lambda name: np.concatenate([getattr(part, name) for part in parts])
        self.faithful, self.n_a, self.n_b, self.n_groups = map(whole, ("faithful", "n_a", "n_b", "n_groups"))
        self.names = [name for part in parts for name in part.names]
        self.pairs, self.link_place = np.unique(whole("links"), return_inverse=True)
        self.link_times, self.link_start = whole("link_times"), np.r_[0, np.cumsum(whole("n_pairs"))]

    def documents(self, split: list[np.ndarray]) -> tuple[dict, np.ndarray]:
        """Columns of documents, each given by the numbers of its texts, and how
        many of the documents hold each pair."""
        split = [codes if self.faithful[codes].all() else codes[:0] for codes in split]
        sizes, codes = np.array([len(s) for s in split]), np.concatenate(split)
        document = np.repeat(np.arange(len(split)), sizes)
        total = lambda each: np.bincount(document, weights=each[codes], minlength=len(split)).astype(np.int64)
        digests = [hashlib.sha256(";".join(map(self.names.__getitem__, s.tolist())).encode()).hexdigest() if len(s) else ""
                   for s in split]

        held, repeats = np.unique(document * len(self.names) + codes, return_counts=True)
        owner, code = np.divmod(held, max(1, len(self.names)))
        counts = self.link_start[code + 1] - self.link_start[code]
        links = _ranges(self.link_start[code], counts)
        keys, inverse = np.unique(np.repeat(owner, counts) << 32 | self.link_place[links], return_inverse=True)
        times = np.zeros(len(keys), dtype=np.int64)
        np.add.at(times, inverse, self.link_times[links] * np.repeat(repeats, counts))
        owner, place = keys >> 32, keys & 0xFFFFFFFF
        edges = np.searchsorted(owner, np.arange(len(split) + 1))
        n_links = np.bincount(owner, weights=times, minlength=len(split)).astype(np.int64)
        cut = lambda x, kind: [x[s:e].astype(kind).tobytes() for s, e in zip(edges[:-1], edges[1:])]
        return ({"n_a": total(self.n_a), "n_b": total(self.n_b), "n_groups": total(self.n_groups), "n_links": n_links,
                 "groups_sha256": digests, "places": cut(place, "<i4"), "times": cut(times, "<i8")},
                np.bincount(place, minlength=len(self.pairs)))


_pairs: dict[tuple[int, int], TokenizerPair] = {}


def _tokenizers(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The worker process's tokenizers, kept between its tasks."""
    key = zlib.crc32(byte_level), zlib.crc32(pieces)
    if key not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenizerPair(byte_level, pieces)
    return _pairs[key]


def _few(split: list[np.ndarray]):
    """Cut a list of documents into ranges with about as many pieces of text each."""
    start = size = 0
    for end, codes in enumerate(split, 1):
        size += len(codes)
        if size >= _PLACES or end == len(split):
            yield start, end
            start, size = end, 0


def _aligner(byte_level: bytes, pieces: bytes):
    """For each batch of documents, one row a document with the places of its
    pairs of linked tokens in a list of the batch's pairs, and one row a pair."""
    def align(batches):
        pair = _tokenizers(byte_level, pieces)
        first = TaskContext.get().partitionId() << 32

        def rows(size, columns):
            columns["batch"] = np.full(size, first + number)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in _ROW],
                schema=_ROW)

        for number, batch in enumerate(small_batches(batches, max_bytes=_BATCH)):
            known = defaultdict(count().__next__)  # numbers texts as they come
            cut = (_BREAK.split(text.as_py()) if text.as_py() else [] for text in batch["text"])
            split = [np.fromiter(map(known.__getitem__, texts), np.int64, len(texts)) for texts in cut]
            texts = _Aligned(pair, list(known))
            among = np.zeros(len(texts.pairs), dtype=np.int64)
            for start, end in _few(split):
                columns, held = texts.documents(split[start:end])
                among += held
                yield rows(end - start, {"id": batch["id"][start:end]} | columns)
            seen = np.flatnonzero(among)
            yield rows(len(seen), {"a": texts.pairs[seen] >> 32, "b": texts.pairs[seen] & 0xFFFFFFFF, "place": seen,
                                   "documents": among[seen]})
    return align


def _score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one batch with the sums over their links."""
    size = max(pairs["place"].to_pylist(), default=0) + 1
    held, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    place = np.asarray(pairs["place"])
    held[place], best[place] = np.asarray(pairs["held"]), np.asarray(pairs["is_best"]).astype(np.int64)
    sums = {"n_best": [], "count_sum": []}
    for places, times in zip(documents["places"].to_pylist(), documents["times"].to_pylist()):
        at, n = np.frombuffer(places, "<i4"), np.frombuffer(times, "<i8")
        sums["n_best"].append(int(n @ best[at]))
        sums["count_sum"].append(int(n @ held[at]))
    kept = documents.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    for name, values in sums.items():
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_a and n_b (tokens by either tokenizer),
    n_groups, n_links (pairs of tokens of A and B in one group), n_best, count_sum
    and groups_sha256.

    ``byte_level`` and ``pieces`` are the contents of the tokenizers' files.  A
    pair of token ids counts in how many rows it is linked.  count_sum adds up
    these counts over a document's links; n_best is the number of links whose
    count no other partner of the same token of A exceeds.  groups_sha256 is the
    digest of the groups, written as "a1,a2|b1;a3|b2,b3".  A text that is null or
    empty, or that a tokenizer doesn't give back byte for byte, has no tokens:
    zeros and an empty digest.  Ids are integers and may be null or repeat;
    other columns play no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = saved(docs.mapInArrow(_aligner(byte_level, pieces), _ROW_TYPE), "aligned-tokens")
    pairs = aligned.where("place is not null").select("batch", "place", "a", "b", "documents")
    counts = saved(pairs.groupBy("a", "b").agg(F.sum("documents").alias("held")), "linked-pairs")
    best = counts.groupBy("a").agg(F.max("held").alias("most"))
    counts = counts.join(best, "a").select("a", "b", "held", (F.col("held") == F.col("most")).alias("is_best"))
    counted = pairs.join(counts, ["a", "b"]).select(F.col("batch").alias("of_batch"), "place", "held", "is_best")
    found = (aligned.where("place is null")
             .select("batch", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times").groupBy("batch")
             .cogroup(counted.groupBy("of_batch"))
             .applyInArrow(_score, "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                   "n_best long, count_sum long"))
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
