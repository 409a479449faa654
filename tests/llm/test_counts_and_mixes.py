"""Operators over whole tables, each against a plain version on small made-up rows."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratioflow.llm.chunk_recipes import exact_duplicates
from ratioflow.llm.contamination import contaminated_words
from ratioflow.llm.domain_scores import cross_entropy_difference
from ratioflow.llm.mixing import mix_sources, source_targets
from ratioflow.llm.token_files import WordEncoder, token_round_trip
from ratioflow.llm.token_lengths import LongestMatch, token_counts
from ratioflow.llm.web_archive import archive_records, archived_payloads, read_archives, write_archives
from ratioflow.llm.tables import new_folder

TEXTS = [None, "", " \t\n", "a", "The cat\tsat.\r\nThe  cat sat!", "the cat sat. the cat sat!", "Ünï çode 漢字 😀 x",
         "don't İstanbul <|endoftext|> é   \x1c x", "w " * 5000 + "end", "The cat\tsat.\r\nThe  cat sat!"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 4}", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, words string").repartition(3)


def test_mix_meets_targets_and_repeats(spark, docs):
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(TEXTS)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), sum(sizes.values()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size for r in own)
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, mix_sources(docs.repartition(1)).collect()))


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out what is left, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: most * sizes[s] for s in rest if weight[s] * level > most * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in rest}
        full |= over


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(6)
    cases = [{s: 10 for s in "abcd"}, {None: 5, "a": 0, "": 7}, {"a": 0}, {"a": 1, "b": 1000}]
    cases += [{s: rng.choice([0, 1, 10, 10, 50, 1000]) for s in rng.sample("abcdefghijklm", rng.randint(1, 12))}
              for _ in range(25)]
    for sizes in cases:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long").coalesce(1)
        found = {r.source: r.target for r in source_targets(table).collect()}
        expected = shares(sizes)
        assert found.keys() == expected.keys()
        assert all(math.isclose(found[s], expected[s], abs_tol=1e-6) for s in sizes), (sizes, found, expected)


def test_repeated_rows_are_mixed_as_documents_of_their_own(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (None, "c", "t")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 4 and sum(r.taken for r in found) == 6


def test_equal_texts_keep_the_smallest_id(docs):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(TEXTS)}
    expected = {(i, min(j for j in normal if normal[j] == t), Counter(normal.values())[t],
                 all(normal[j] != t for j in range(i)), hashlib.sha256(t.encode()).hexdigest())
                for i, t in normal.items()}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected


def test_windows_of_items_are_found(spark, docs):
    items = spark.createDataFrame([("a", "SAT the-cat"), ("b", "x"), ("b", "çode 漢字"), ("c", None), ("d", "..."),
                                   ("e", "w " * 11), ("f", "w " * 9 + "end")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in contaminated_words(docs, items).collect()}
    sha = lambda *ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert found[4] == found[5] == (6, 3, 1, sha("a"))
    assert found[6][1:] == (3, 1, sha("b"))
    assert found[8] == (5001, 5001, 2, sha("e", "f"))
    assert found[0] == (0, 0, 0, sha())
    assert contaminated_words(docs, items.limit(0)).where("contaminated").count() == 0


def test_hits_equal_a_search_at_every_word(spark):
    rng = random.Random(7)
    draw = lambda n: [f"w{rng.randrange(6)}" for _ in range(n)]
    items = [(f"i{k}", draw(rng.choice([1, 2, 4, 5, 9, 10, 11, 14]))) for k in range(12)]
    texts = [draw(rng.randrange(60)) for _ in range(40)]
    texts += [draw(5) + words + draw(5) for _, words in items]
    rows = [(None if k % 9 == 0 else k // 2, " ".join(t)) for k, t in enumerate(texts)]  # ids repeat or are missing
    expected = Counter()
    for (number, _), words in zip(rows, texts):
        hit, found = set(), set()
        for name, item in items:
            for at in range(max(1, len(item) - 9)):
                window = item[at:at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        found.add(name)
        expected[(number, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                  bool(hit))] += 1
    got = contaminated_words(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame([(n, " ".join(w)) for n, w in items], "item_id string, text string"))
    assert Counter(map(tuple, got.collect())) == expected


def test_archives_return_what_was_written(spark):
    pages = spark.createDataFrame([(3, "http://a/\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""),
                                   (5, "u", "é\r\n\r\n" * 9000)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    archives = write_archives(archive_records(pages, chunk_bytes=1000), folder)
    chunks = read_archives(spark, archives, folder, chunk_bytes=700)
    payload = b"".join(r.data for r in chunks.where("record_id = '5'").orderBy("chunk_no").collect())
    assert payload == ("é\r\n\r\n" * 9000).encode()
    name = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert {tuple(r) for r in archived_payloads(chunks).collect()} == {
        ("1", 4, name(b"same"), "response", None), ("3", 4, name(b"same"), "revisit", "1"),
        ("2", 0, name(b""), "response", None), ("4", 0, name(b""), "revisit", "2"),
        ("5", len(payload), name(payload), "response", None)}


def test_token_files_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_round_trip(docs, path).collect())) == expected


def test_longest_match_counts_equal_a_plain_search(docs):
    vocabulary = [b" ", b" a", b"a", b"b", b"ab", b"abc", b"abcde", b"cd", b"bcd", b"d", b"e"]

    def plain(word):
        count = 0
        while word:
            best = max((v for v in vocabulary if word.startswith(v)), key=len, default=None)
            if best is None:
                return 1
            word, count = word[len(best):], count + 1
        return count

    matcher = LongestMatch(vocabulary)
    letters = b"abcdex"
    for number in range(6 ** 6):
        word = bytes(letters[number // 6 ** i % 6] for i in range(6))[:number % 7]
        assert matcher.count(word) == plain(word)
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(docs, vocabulary).collect()}
    assert counts[0] == (0, 0) and counts[3] == (1, 1) and counts[8] == (5001, 5001)


def test_cross_entropy_difference_equals_plain_sums(spark):
    texts = {1: "a b a b", 2: "a c", 3: None, None: "d " * 40}
    target = ["a b", "b a b"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.difference) for r in
             cross_entropy_difference(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert found[3] == (0, None)
    assert found[1][0] == 4 and found[1][1] < min(found[2][1], found[None][1])
    pairs = lambda t: list(zip(["^", *t.split()], t.split()))
    scale = 5 / 46
    models = [(Counter(p for t in target for p in pairs(t)), 1.0),
              (Counter(p for t in texts.values() if t for p in pairs(t)), scale)]
    loss = lambda model, weight, pair: -math.log(
        (model[pair] * weight + .01) / (sum(n for p, n in model.items() if p[0] == pair[0]) * weight + .01 * 4))
    for i in (1, 2, None):
        each = [loss(*models[0], p) - loss(*models[1], p) for p in pairs(texts[i])]
        assert math.isclose(found[i][1], sum(each) / len(each), rel_tol=1e-9)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert mix_sources(none).count() == exact_duplicates(none).count() == 0
    assert cross_entropy_difference(none, none).count() == 0
    assert archived_payloads(read_archives(spark, write_archives(archive_records(
        none.select("doc_id", "source", "text").toDF("page_id", "url", "html")), new_folder(spark, "warc")), "/")).count() == 0


def test_a_small_store_of_words_gives_the_same_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        tokenizer = file.read()
    texts = [b"the cat sat, and the cat ran", None, b"", b"a dog (the old one) sat", b"the cat sat again"] * 3
    small, large = WordEncoder(tokenizer, kept_words=4), WordEncoder(tokenizer)
    assert [small.encode([t]) for t in texts] == [large.encode([t]) for t in texts]


def test_a_word_is_looked_up_once_for_all_texts():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            Counted.lookups += 1
            return super().get(*key)

        def __getitem__(self, key):
            Counted.lookups += 1
            return super().__getitem__(key)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encoder = WordEncoder(file.read())
    expected = encoder.encode([b"the cat sat"])[0]
    encoder.known = Counted(encoder.known)
    assert encoder.encode([b"the cat\tsat"] * 100) == [expected] * 100 and Counted.lookups == 3
