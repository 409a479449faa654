"""Near-duplicate documents: a similarity join on word shingles with PartEnum signatures.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  Sets of similar size differ in a bounded number of
shingles.  So if the range of shingle hashes is cut into enough partitions,
each halved again, some partition holds at most one difference, and one of
its halves is equal in both sets.  Every set emits one signature for each
such subset of its partitions; linked sets always share one (Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", 2006).  Documents that share
a signature are then compared exactly.

Two linked sets agree in more than a third of the subsets, since hashing
spreads their differences.  Large sets therefore emit the subsets of a fixed
number of partitions only: with 32, the chance that a linked pair shares none
is below 1 in 10^12, and a document costs the same however long it is.

Where passages recur in many documents, unlike sets share signatures too, and
all pairs of such a group would be too many.  The sets of crowded groups are
paired by their rarest shingles instead (prefix filter: Chaudhuri, Ganti and
Kaushik, "A primitive operator for similarity joins", 2006), which loses no link.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.components import connected_components
from ratioflow.llm.tables import saved, small_side
from ratioflow.llm.words import HASH_BITS, hashed_words, mix, shingle_sets, small_batches

#: 64-bit words of the bitmap that rules out most unlike pairs before their texts are compared.
_BITMAP_WORDS = 8
#: Shifted partitionings tried for a set whose partitions are too often empty.
_SHIFTS = 6
#: Partitions whose signatures a set needs to emit.
_ENOUGH = 32
#: Bytes of text that a task works on at a time, unless one text is longer.
_BATCH = 1 << 20
#: Signatures of each set by which a pair is made once only.
_FIRST = 8
#: Sets that may share a signature before they are paired by rare shingles instead.
_CROWD = 64
#: Sets of crowded groups that may hold a shingle before it counts as common.
_COMMON = 16
#: Common shingles whose order is kept, at 8 bytes each.
_RANKED = 1_000_000


class SignatureScheme:
    """Size bands and partition counts for one similarity threshold.

    ``percent``: least similarity in hundredths.  ``parts``: how many parts a
    partition is cut into, two at least; a signature covers all but one.
    ``enough``: partitions that a set needs to emit; None for all."""

    def __init__(self, percent: int, parts: int = 2, enough: int | None = _ENOUGH, largest: int = 1 << 40):
        self.percent, self.parts = percent, parts
        lows, highs = [], []
        low = 1
        while low <= largest:
            lows.append(low)
            highs.append(low * 100 // percent)
            low = highs[-1] + 1
        self.lows = np.array(lows)
        highs.append(highs[-1] * 100 // percent)
        # In band t, the larger set has at most highs[t] shingles, so linked
        # sets differ in at most ``apart`` and that many // 2 partitions hold
        # two differences or more.
        apart = np.array([2 * h * (100 - percent) // (100 + percent) for h in highs])
        self.spoilt = apart // 2
        # The least size that can reach a set of the band; none where only equal sets are linked.
        self.enters = np.where(apart > 0, -(-np.array([*lows, low]) * percent // 100), 1 << 62)
        self.enough = enough or 1 << 40
        least = np.array([1, *lows])
        self.partitions = self.spoilt + 1
        for _ in range(12):
            hollow = self.partitions * np.minimum(1, parts * np.exp(-least * (parts - 1) / parts / self.partitions))
            spare = np.where((self.spoilt > 0) & (self.spoilt < self.enough), np.ceil(hollow * 1.2), 0)
            self.partitions = self.spoilt + 1 + spare.astype(np.int64)
        self.emitted = np.where(self.spoilt < self.enough, self.partitions + 1, self.enough)

    def signatures(self, document: np.ndarray, shingle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(document number, signature) rows for sorted shingle sets of
        ``count`` documents."""
        sizes = np.bincount(document, minlength=count)
        own_band = np.searchsorted(self.lows, sizes, side="right") - 1
        found = [self._of_band(document, shingle, sizes, own_band + step, step) for step in (0, 1)]
        return np.concatenate([d for d, _ in found]), np.concatenate([s for _, s in found])

    def _of_band(self, document, shingle, sizes, band, step):
        """Signatures that meet sets whose larger partner lies in ``band``."""
        scrambled = mix(shingle)
        pending = sizes >= self.enters[band]
        out_documents, out_signatures = [], []
        for shift in range(_SHIFTS):
            # A partition whose signatures may be empty cannot be relied on.
            # Where a set has too many of them, it also takes the next,
            # shifted partitioning, and so does any like partner that needs it.
            held = np.flatnonzero(pending)
            if not len(held):
                break
            first_slot = np.zeros(len(held) + 1, dtype=np.int64)
            emitted = self.emitted[band[held]] * self.parts
            np.cumsum(emitted, out=first_slot[1:])
            place = np.full(len(sizes), -1)
            place[held] = np.arange(len(held))
            mine = place[document] >= 0
            row = place[document[mine]]
            fine = (self.partitions[band[held]] * self.parts)[row].astype(np.float64)
            spot = np.floor(shingle[mine] / 2.0 ** HASH_BITS * fine + shift * self.parts / _SHIFTS).astype(np.int64)
            used = spot < emitted[row]
            slot, values = (first_slot[row] + spot)[used], scrambled[mine][used]
            starts = np.flatnonzero(np.r_[len(slot) > 0, slot[1:] != slot[:-1]][:len(slot)])
            sums = np.zeros(first_slot[-1], dtype=np.uint64)
            if len(starts):
                sums[slot[starts]] = np.add.reduceat(values, starts)
            filled = np.zeros(first_slot[-1], dtype=bool)
            filled[slot[starts]] = True
            sums, filled = sums.reshape(-1, self.parts), filled.reshape(-1, self.parts)
            owner = np.repeat(np.arange(len(held)), np.diff(first_slot) // self.parts)
            number = np.arange(len(owner)) - (first_slot[:-1] // self.parts)[owner]
            sound = np.ones(len(owner), dtype=bool)
            for subset in combinations(range(self.parts), self.parts - 1):
                some = filled[:, subset].any(axis=1)
                sound &= some
                label = (((band[held][owner] * _SHIFTS + shift) * self.parts ** 2 + sum(subset)) << 40) + number
                signature = mix(sums[:, subset].sum(axis=1, dtype=np.uint64) ^ mix(label.astype(np.uint64)))
                out_documents.append(held[owner[some]])
                out_signatures.append(signature[some])
            sound = np.bincount(owner, weights=sound, minlength=len(held))
            spoilt = self.spoilt[band[held]]
            pending[held[(sound > spoilt) | (spoilt >= self.enough)]] = False
        rest = np.flatnonzero(pending)  # sets that no partitioning serves meet in one group a band
        out_documents.append(rest)
        out_signatures.append(mix(((band[rest] + 1) << 8).astype(np.uint64)))
        return np.concatenate(out_documents), np.concatenate(out_signatures)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80, enough: int | None = _ENOUGH) -> DataFrame:
    """One row per document: its id, n_shingles (size of its set of shingles
    of ``words`` words) and component_id, the smallest id reachable over links.

    Documents are linked when 100 * shared shingles >= percent * all shingles
    of the two.  A shorter text is one shingle; a null text or one without
    words has none, is linked with nothing and is its own component.  Ids are
    integers; rows that repeat an id count as one document per distinct text
    set and share the component, and a row without an id is linked with nothing.
    ``enough``: partitions whose signatures a large set emits; None for all,
    which turns the tiny chance of missing a link into certainty, at a cost
    that grows with the length of a text.  Other columns of ``docs`` play no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(docs.mapInArrow(_sketcher(words), _SKETCH), "sketches")
    same = ["n", "key", "key2"]
    classes = sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("class"))
    # A set's first document stands for all that have the same set.
    members = saved(sketches.select("id", *same).join(classes, same, "left")
                    .select("id", "n", F.coalesce("class", "id").alias("class")), "set-classes")

    # Rows that share an id belong together, whatever their texts.
    repeated = (members.where("id is not null").groupBy("id").agg(F.min("class").alias("a"), F.max("class").alias("last"))
                .where("a < last").select("id", "a"))
    links = saved(members.join(small_side(saved(repeated, "repeated-ids")), "id").where("a < class")
                  .select("a", F.col("class").alias("b")).distinct(), "same-id-links")

    signatures = (docs.mapInArrow(_signer(words, percent, enough), "signature long, id long")
                  .repartition("signature").sortWithinPartitions("signature"))
    shared = signatures.mapInArrow(_repeated, "signature long, id long")
    groups = saved(shared.join(members.select("id", "class"), "id").select("signature", "class").distinct(),
                   "signature-groups")

    sizes = ["n", *(f"b{i}" for i in range(_BITMAP_WORDS))]
    profiles = sketches.withColumnRenamed("id", "class").select("class", *sizes)

    # First compare every set with one that it shares a signature with, the
    # smallest and then another: that connects most copies of a text in linear work.
    placed = groups.withColumn("component", F.col("class"))
    for turn in (0, 1):
        rank = F.xxhash64(F.lit(turn), "class") if turn else F.col("class")
        centres = placed.groupBy("signature").agg(F.min_by(F.struct("class", "component"), rank).alias("centre"))
        near_centre = (placed.join(centres, "signature").where(F.col("component") != F.col("centre.component"))
                       .select(F.col("centre.class").alias("a"), F.col("class").alias("b")).distinct())
        likely = (near_centre.join(_named(profiles, "a"), "a").join(_named(profiles, "b"), "b")
                  .where(_may_match(percent)).groupBy("b").agg(F.min("a").alias("a")))
        links = links.union(_verified(likely, docs, words, percent))
        parts = connected_components(links).withColumnRenamed("node", "class")
        placed = groups.join(parts, "class", "left").withColumn("component", F.coalesce("component", "class"))

    # Then compare all pairs that share a signature but aren't connected yet.  Like
    # sets share many signatures, so a pair is made at the smallest only.  Each
    # row has its set's first few; if two sets share one of those, the smallest
    # that they share is among them.
    rest = saved(_unconnected(placed), "open-groups")
    crowd = saved(rest.where(F.col("sets") > _CROWD).select("class", "component").distinct(), "crowded-sets")
    rest = rest.where(F.col("sets") <= _CROWD)
    if not crowd.isEmpty():
        rest = saved(rest.union(_unconnected(_by_rare_shingles(crowd, docs, words, percent))), "open-groups")
    rest = rest.select("signature", "class", "component")
    first = rest.groupBy("class").agg(F.slice(F.sort_array(F.collect_list("signature")), 1, _FIRST).alias("first"))
    rest = saved(rest.join(profiles, "class").join(first, "class"), "open-sets")
    left, right = (rest.select("signature", F.col("component").alias(f"component_{s}"), F.col("class").alias(s),
                               *(F.col(c).alias(f"{c}_{s}") for c in [*sizes, "first"])) for s in "ab")
    smallest = F.array_min(F.array_intersect("first_a", "first_b"))
    pairs = (left.join(right, (left.signature == right.signature) & (F.col("component_a") < F.col("component_b"))
                       & _may_match(percent) & F.coalesce(left.signature == smallest, F.lit(True)))
             .select("a", "b").distinct())
    links = links.union(_verified(pairs, docs, words, percent))

    found = connected_components(links).withColumnRenamed("node", "class")
    return (members.join(found, "class", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class").alias("component_id")))


def _unconnected(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` (signature, class, component) whose signature sets
    of several components share, and how many ``sets`` share it."""
    shared = (placed.groupBy("signature")
              .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets"))
              .where("low < high").select("signature", "sets"))
    return placed.join(shared, "signature").select("signature", "class", "component", "sets")


def _by_rare_shingles(sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each of ``sets`` (class, component), rows (signature, class, component)
    with its rarest shingles as signatures.

    If all sets list their shingles in one order, two similar sets share one
    among the first n * (100 - percent) / 100 + 1 of each.  Common shingles come
    last in that order, so few unlike sets meet.  The order of the ``_RANKED`` most
    common ones is sent to every task; all others come first, in the order of
    their hashes."""
    texts = docs.join(small_side(sets.select(F.col("class").alias("id")).distinct()), "id")
    held = saved(texts.mapInArrow(_lister(words), "class long, shingles array<long>"), "crowded-shingles")
    common = (held.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("holders"))
              .where(F.col("holders") > _COMMON).orderBy(F.desc("holders"), "shingle").limit(_RANKED))
    common = common.select("shingle").toArrow()["shingle"].to_numpy()[::-1]  # of bounded size
    order = docs.sparkSession.sparkContext.broadcast(common)
    return saved(held.mapInArrow(_rarest(order, percent), "class long, signature long").distinct()
                 .join(sets, "class").select("signature", "class", "component"), "rare-shingles")


_SKETCH = "id long, n long, key long, key2 long, " + ", ".join(f"b{i} long" for i in range(_BITMAP_WORDS))


def _named(profiles: DataFrame, side: str) -> DataFrame:
    return profiles.select(*(F.col(c).alias(side if c == "class" else f"{c}_{side}") for c in profiles.columns))


def _may_match(percent: int):
    """False only for pairs that can't reach the similarity: by their sizes, or
    because their bitmaps (each shingle flips one bit) differ in more bits
    than similar sets have differences."""
    bits = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"b{i}_a").bitwiseXOR(F.col(f"b{i}_b")))
                                       for i in range(_BITMAP_WORDS)))
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (bits * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids with texts that reach the similarity; an id may
    have several texts."""
    pairs = saved(pairs.select("a", "b"), "pairs")
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    texts = saved(docs.join(small_side(wanted), "id").distinct(), "pair-texts")
    both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))
    return saved(both.mapInArrow(_comparer(words, percent), "a long, b long"), "similar-pairs")


def _sketcher(words):
    def sketch(batches):
        for batch in small_batches(batches, _BATCH):
            document, shingle = shingle_sets(*hashed_words(batch["text"]), words)
            n = batch.num_rows
            starts = np.flatnonzero(np.r_[True, document[1:] != document[:-1]]) if len(document) else []
            columns = [batch["id"], np.bincount(document, minlength=n)]
            for salt in (1, 2):  # two sums name a set
                sums = np.zeros(n, dtype=np.uint64)
                if len(document):
                    sums[document[starts]] = np.add.reduceat(mix(shingle + np.uint64(salt << 60)), starts)
                columns.append(sums.view(np.int64))
            bit = (mix(shingle) >> np.uint64(40)).astype(np.int64) % (64 * _BITMAP_WORDS)
            odd = np.bincount(document * 64 * _BITMAP_WORDS + bit, minlength=n * 64 * _BITMAP_WORDS) & 1
            bitmap = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, _BITMAP_WORDS)
            columns += [np.ascontiguousarray(bitmap[:, i]) for i in range(_BITMAP_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["id", "n", "key", "key2", *(f"b{i}" for i in range(_BITMAP_WORDS))])
    return sketch


def _lister(words):
    def list_shingles(batches):
        for batch in small_batches(batches, _BATCH):
            document, shingle = shingle_sets(*hashed_words(batch["text"]), words)
            borders = np.searchsorted(document, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], ["class", "shingles"])
    return list_shingles


def _rarest(order, percent):
    """Picks the first shingles of each set; those in ``order`` (the most common last) follow all others."""
    def pick(batches):
        by_hash = np.argsort(order.value)
        common = order.value[by_hash]
        for batch in small_batches(batches, _BATCH):
            sizes = np.diff(batch["shingles"].offsets.to_numpy())
            shingle = batch["shingles"].flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.zeros(len(shingle), dtype=np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, shingle), len(common) - 1)
                rank = np.where(common[at] == shingle, by_hash[at] + 1, 0)
            sequence = np.lexsort((shingle, rank, row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = sequence[place < (sizes * (100 - percent) // 100 + 1)[row]]
            yield pa.RecordBatch.from_arrays([batch["class"].take(pa.array(row[first])), pa.array(shingle[first])],
                                             ["class", "signature"])
    return pick


def _signer(words, percent, enough):
    def sign(batches):
        scheme = SignatureScheme(percent, enough=enough)
        for batch in small_batches(batches, _BATCH):
            sets = shingle_sets(*hashed_words(batch["text"]), words)
            document, signature = scheme.signatures(*sets, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signature.view(np.int64)), batch["id"].take(pa.array(document))], ["signature", "id"])
    return sign


def _repeated(batches):
    """Rows, sorted by signature, whose signature another row has too."""
    last, last_repeats = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = batch["signature"].to_numpy()
        goes_on = last is not None and last["signature"][0].as_py() == signature[0]
        if last_repeats or goes_on:
            yield last
        equal = signature[1:] == signature[:-1]
        repeats = np.r_[goes_on, equal] | np.r_[equal, False]
        last, last_repeats = batch.slice(batch.num_rows - 1), bool(repeats[-1])
        repeats[-1] = False  # whether it repeats may depend on the next batch
        yield batch.filter(pa.array(repeats))
    if last_repeats:
        yield last


def _comparer(words, percent):
    def compare(batches):
        for batch in small_batches(batches, _BATCH, 2048):
            n = batch.num_rows
            size, keys = [], []
            for side in ("text_a", "text_b"):
                document, shingle = shingle_sets(*hashed_words(batch[side]), words)
                size.append(np.bincount(document, minlength=n))
                keys.append(document.astype(np.uint64) << np.uint64(HASH_BITS) | shingle)
            shared = np.intersect1d(*keys, assume_unique=True) >> np.uint64(HASH_BITS)
            common = np.bincount(shared.astype(np.int64), minlength=n)
            like = (common > 0) & (100 * common >= percent * (size[0] + size[1] - common))
            yield batch.select(["a", "b"]).filter(pa.array(like))
    return compare
