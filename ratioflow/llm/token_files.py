"""Token ids as Parquet list columns, in one global order.

Documents are range-sorted by id, encoded, and written with one row per
document.  Token lists use a dictionary while a column chunk's ids fit one and
delta encoding beyond it; row groups and pages are kept small and carry
indexes, so a reader can take some documents, or only their lengths, without
reading the rest.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratioflow.llm.tables import new_folder
from ratioflow.llm.words import small_batches

#: Writer settings: row groups of 32 MB, pages of 256 kB, and version 2 pages,
#: whose integers are delta-encoded where no dictionary is used.
LAYOUT = {"parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
          "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true", "compression": "zstd"}
#: Encoded words that a worker keeps, at some 300 bytes each.
KEPT_WORDS = 1_000_000
#: Bytes of text that a worker splits into words at a time, unless one text is longer.
_PIECE = 4 << 20


class WordEncoder:
    """Token ids of texts by a tokenizer whose tokens never span white space.

    Each distinct word is encoded once and kept, as little-endian 32-bit ids;
    a full store keeps only words that the texts at hand repeat."""

    def __init__(self, tokenizer: bytes, kept_words: int = KEPT_WORDS):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        size = self.tokenizer.get_vocab_size()
        self.ends = np.zeros(size, dtype=bool)
        if suffix:
            for piece, number in self.tokenizer.get_vocab().items():
                self.ends[number] = piece.endswith(suffix)
        self.known: dict[bytes, bytes] = {}
        self.kept_words = kept_words
        # Marks that the tokenizer always parts from the letters before them.
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.marks = "".join(m for m in ".,;:!?()*%&$#" if ids("a" + m) == ids("a") + ids(m)).encode()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text, given in UTF-8."""
        ids, sizes = self.encode_column(pa.array(texts, pa.binary()).cast(pa.string()))
        return [part.tobytes() for part in np.split(ids, np.cumsum(sizes)[:-1])] if texts else []

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.  A word is
        looked up once, however often the texts repeat it."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        lists = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(lists) if ids is None]
        if len(self.known) + len(new) > self.kept_words:
            self.known = {w: ids for w, ids in zip(words, lists) if ids is not None}
        self._learn([words[i] for i in new])
        for i in new:
            lists[i] = self.known[words[i]]
        place = coded.indices.to_numpy()
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))[place] // 4
        ids = np.frombuffer(b"".join(map(lists.__getitem__, place.tolist())), dtype="<u4")
        return ids, np.diff(np.r_[0, np.cumsum(sizes)][split.offsets.to_numpy()])

    def _learn(self, new: list[bytes]) -> None:
        """Encode distinct words that aren't kept yet, and keep their ids."""
        letters, others, marked = [], [], {}
        for word in new:
            if _of_letters(word):
                letters.append(word)
            elif _of_letters(core := word.rstrip(self.marks)):
                marked[word] = core
            else:
                others.append(word)
        self._encode_words(letters, others)
        parts = {*marked.values(), *(w[len(core):] for w, core in marked.items())} 
        parts = [w for w in parts if w not in self.known]
        self._encode_words([w for w in parts if _of_letters(w)], [w for w in parts if not _of_letters(w)])
        for word, core in marked.items():
            self.known[word] = self.known[core] + self.known[word[len(core):]]

    def _encode_words(self, letters: list[bytes], others: list[bytes]) -> None:
        for start in range(0, len(letters), 512):
            self._encode_letters(letters[start:start + 512])
        self._encode_each(others)

    def _encode_letters(self, words: list[bytes]) -> None:
        """Encode words of letters in one text.  Each is one unit to the
        tokenizer, so the last tokens of units are the words' borders."""
        text = b" ".join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        borders = np.flatnonzero(self.ends[ids]) + 1
        if len(borders) != len(words) or borders[-1] != len(ids):
            self._encode_each(words)
            return
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (borders * 4).tolist()):
            self.known[word] = data[start:end]
            start = end

    def _encode_each(self, words: list[bytes]) -> None:
        for start in range(0, len(words), 1024):
            some = words[start:start + 1024]
            for word, found in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype="<u4").tobytes()


def _of_letters(word: bytes) -> bool:
    return word.isalpha() or word.decode().isalpha()


_encoders: dict[tuple[int, int], WordEncoder] = {}


def _encoder(tokenizer: bytes, kept_words: int) -> WordEncoder:
    """The worker process's encoder for this tokenizer, kept between its tasks."""
    key = zlib.crc32(tokenizer), kept_words
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer, kept_words)
    return _encoders[key]


def write_token_lists(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text", kept_words: int = KEPT_WORDS) -> None:
    """Write doc_id, part, ahead (tokens before the document in its part),
    n_tokens and ids (with ``end_id`` last) in ascending id order, null first.

    A null text is written as an empty one.  Rows that share an id follow each
    other by text.  Other columns of ``docs`` aren't written.  A smaller
    ``kept_words`` saves workers memory and costs time; the result is the same.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # of fixed size

    def encode(batches):
        encoder, ahead = _encoder(tokenizer.value, kept_words), 0
        for batch in small_batches(batches, _PIECE, 1024):
            ids, sizes = encoder.encode_column(batch["text"])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            borders = np.r_[0, np.cumsum(sizes)]
            ids = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(ahead + borders[:-1]),
                                              pa.array(sizes), ids], ["doc_id", "part", "ahead", "n_tokens", "ids"])
            ahead += int(borders[-1])

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    (ordered.mapInArrow(encode, "doc_id long, part int, ahead long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(folder))


def read_token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids."""
    written = spark.read.parquet(folder)
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part: a few bytes for every file of tokens.
    bases = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("base"))
    return (written.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("ahead")).alias("start"), "n_tokens", "ids"))


def list_checksums(lists: DataFrame) -> DataFrame:
    """``ids`` replaced by ids_crc32, the CRC-32 of the ids as little-endian
    32-bit integers."""
    def checksum(batches):
        for batch in batches:
            ids, column = batch["ids"], []
            values, borders = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            for start, end in zip(borders[:-1], borders[1:]):
                column.append(zlib.crc32(values[start:end].tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"],
                                              pa.array(column, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])
    return lists.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_round_trip(docs: DataFrame, tokenizer_path: str, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Write ``docs`` to a new shared folder and return what it holds, with checksums."""
    folder = new_folder(docs.sparkSession, "tokens")
    write_token_lists(docs, tokenizer_path, folder, kept_words=kept_words)
    return list_checksums(read_token_lists(docs.sparkSession, folder))
