"""Benchmark passages in documents against a search of every place."""

import hashlib
import random
import re

from ratioflow.llm.contamination import contaminated_words


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        size = min(10, len(words(item)))
        windows = {tuple(words(item)[i:i + size]) for i in range(len(words(item)) - size + 1)} if size else set()
        for at in range(len(own)):
            if tuple(own[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(name)
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_a_search_of_every_place(spark):
    rng = random.Random(5)
    vocabulary = ["one", "Two", "ÉTÉ", "été", "İx", "K9", "漢字", "four", "FIVE", "a_b"]  # made-up texts
    some = lambda least, most: " ".join(rng.choices(vocabulary, k=rng.randint(least, most)))
    items = [(f"i{n}", some(n, n)) for n in (1, 2, 3, 4, 5, 7, 10, 13, 20)] + [("none", " - ")]
    items[0] = ("i1", "rare")
    rows = [(i, some(0, 12) + ", " + rng.choice(items)[1].upper().lower() + "; " + some(0, 9)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "..."), (103, "RARE"), (104, items[-2][1])]
    found = contaminated_words(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {tuple(r) for r in found} == {(i, *searched(text, items)) for i, text in rows}
