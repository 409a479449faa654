"""Near-duplicate documents against a comparison of all pairs."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ratioflow.llm.similar_sets import _by_rare_shingles, _rarest, near_duplicates


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, bool(words)))}


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {(i, len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("seed, enough", [(1, 32), (2, 32), (3, None)])
def test_equals_comparison_of_all_pairs(spark, seed, enough):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    boilerplate = " ".join(rng.choices(vocabulary, k=40))
    rows = []
    for _ in range(60):  # made-up texts, each followed by copies with a growing number of changed words
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 6, 8, 9, 10, 14, 30, 90, 300]))
        for changes in range(rng.choice([1, 1, 2, 8])):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            text = " ".join(copy)
            rows.append((len(rows) * 7 % 1009, text.upper() if rng.random() < 0.2 else text))
    rows += [(2000 + i, boilerplate + " " + " ".join(rng.choices(vocabulary, k=15))) for i in range(20)]
    rows += [(3000, None), (3001, ""), (3002, " \t\n"), (3003, "Ärger mit É"), (3004, "ärger mit é")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {tuple(r) for r in near_duplicates(docs, enough=enough).collect()} == all_pairs(rows)


def test_unlike_texts_with_a_common_passage_form_no_large_groups(spark):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(24))
    rows = []
    for i in range(200):  # made-up texts; every tenth is followed by a copy with one more word
        text = passage + " " + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(14))
        rows += [(len(rows), text)] + [(len(rows) + 1, text + " more")] * (i % 10 == 0)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == all_pairs(rows)

    sets = docs.selectExpr("doc_id AS class", "doc_id AS component")
    held = {}
    for row in _by_rare_shingles(sets, docs.toDF("id", "text"), 5, 80).collect():
        held.setdefault(row["class"], set()).add(row.signature)
    assert max(Counter(s for own in held.values() for s in own).values()) == 2
    assert all(held[i] & held[i + 1] for i, text in rows if (i + 1, text + " more") in rows)


def test_common_shingles_come_last_without_a_row_for_each():
    sets = pa.record_batch({"class": [1, 2, 3], "shingles": [[3, 5, 7, 9, 11], [3, 7], [3]]})
    order = SimpleNamespace(value=np.array([7, 3]))
    found = [b.to_pydict() for b in _rarest(order, 80)([sets.slice(0, 1), sets.slice(1)])]
    assert found == [{"class": [1, 1], "signature": [5, 9]}, {"class": [2, 3], "signature": [7, 3]}]
    none = next(_rarest(SimpleNamespace(value=np.array([], dtype=np.int64)), 80)([sets]))
    assert none.to_pydict() == {"class": [1, 1, 2, 3], "signature": [3, 5, 3, 3]}


def test_empty_table_repeated_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5, 1), (1, "a b c d e f", 5, 1), (2, "A b c d e f", 6, 2)],
                                 "doc_id long, text string, component_id long, n long")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_text_of_a_repeated_id_is_compared(spark):
    def text(word, end=""):
        return " ".join(f"{word}{i}" for i in range(60)) + end

    rows = [(5, text("a")), (5, text("b")), (3, text("a", " more")), (7, text("b", " more")),
            (15, text("c")), (15, text("d")), (13, text("c")), (12, text("d")), (20, text("e"))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {
        (3, 3), (5, 3), (7, 3), (12, 12), (13, 12), (15, 12), (20, 20)}
