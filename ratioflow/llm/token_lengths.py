"""Token counts by greedy longest match, without building the pieces.

A vocabulary trie gets failure links: where a word can't be matched further,
the link names the state that stands for the rest, and a stored number says how
many pieces were completed on the way.  So each byte of a word is looked at
once (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.words import small_batches


class LongestMatch:
    """Counts the pieces of a word under repeated longest match.

    A word that the vocabulary can't cover this way counts as one unknown
    token; the empty word has none."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            state = 0
            for byte in piece:
                if byte not in self.next[state]:
                    self.next[state][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                state = self.next[state][byte]
            whole[state] = state != 0
        self.fail: list[int | None] = [None] * len(self.next)
        self.done = [0] * len(self.next)
        level = [0]
        while level:
            for state in level:
                for byte, child in self.next[state].items():
                    if whole[child]:
                        self.fail[child], self.done[child] = 0, 1
                    else:
                        self.fail[child], self.done[child] = self._step(self.fail[state], byte, self.done[state])
            level = [child for state in level for child in self.next[state].values()]

    def _step(self, state: int | None, byte: int, count: int) -> tuple[int | None, int]:
        """The state after ``byte``, following failure links from ``state``."""
        while state is not None:
            if byte in self.next[state]:
                return self.next[state][byte], count
            count += self.done[state]
            state = self.fail[state]
        return None, 0

    def count(self, word: bytes) -> int:
        state, count = 0, 0
        for byte in word:
            state, count = self._step(state, byte, count)
            if state is None:
                return 1
        while state:
            count += self.done[state]
            state = self.fail[state]
            if state is None:
                return 1
        return count


def byte_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file as bytes.  Such files write each
    byte as one printable character: itself where it is printable in Latin-1,
    else the next free character from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in pieces if all(c in byte_of for c in piece)]


class _Memo(dict):
    """Token count of each word met; starts anew when it holds a million."""

    def __init__(self, matcher: LongestMatch):
        self.matcher = matcher

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        count = self[word] = self.matcher.count(b" " + word)
        return count


def token_counts(docs: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words and n_tokens under greedy longest match.

    Words are the runs between ASCII white space, matched with a space before
    them as byte-level vocabularies have it.  Null and empty texts have no
    words and no tokens.  Other columns play no part.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary has a fixed size

    def count(batches):
        memo = _Memo(LongestMatch(pieces.value))
        for batch in small_batches(batches):
            words = [t.split() if t else [] for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(w) for w in words], pa.int64()),
                 pa.array([sum(map(memo.__getitem__, w)) for w in words], pa.int64())], ["id", "n_words", "n_tokens"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(count, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)
