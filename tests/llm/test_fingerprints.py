"""Document fingerprints against sets of word runs."""

import hashlib
import random

from pyspark.sql import functions as F

from ratioflow.llm.text_fingerprints import as_text, fingerprint_edits, likeness, with_fingerprint


def runs(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def shared(a, b):
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def test_edits_and_likeness(spark):
    rng = random.Random(4)
    texts = [" ".join(f"W{rng.randrange(900)}" for _ in range(n)) for n in (3, 8, 40, 90, 300, 700, 2000, 9000)]
    texts += [texts[5][:3000] + " more", "", None, "Ünï çode 漢字 😀 x", " \n", "one", "one", "a b c d e f"]
    rows = [(i * 7 % 31, t, "x") for i, t in enumerate(texts)]  # made-up texts
    found = {r.doc_id: r for r in fingerprint_edits(
        spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(4)).collect()}
    assert len(found) == len(rows)
    falling = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    for (i, text), (_, after) in zip(falling, falling[1:] + falling[:1]):
        half, got = len(text) // 2, found[i]
        edited = text[:len(text) - half] + after[:half]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(got.near_edited - shared(text, edited)) < 0.15
        assert abs(got.near_next - shared(text, after)) < 0.15
    of = {t: found[i].fingerprint for i, t, _ in rows}
    assert of[None] == of[""] == of[" \n"] != of["one"]
    assert all(len(f) == 256 for f in of.values())


def test_estimates_have_no_bias(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(150):  # made-up pairs that share their first part
        a = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([30, 200, 800]))]
        keep = rng.randrange(len(a))
        pairs.append((" ".join(a), " ".join(a[:keep] + [f"v{rng.randrange(10 ** 6)}" for _ in a[keep:]])))
    df = spark.createDataFrame(pairs, "a string, b string").withColumns({"text_a": F.col("a"), "text_b": F.col("b")})
    df = with_fingerprint(with_fingerprint(df, "a", "one"), "b", "two").withColumn("near", likeness("one", "two"))
    errors = [r.near - shared(r.text_a, r.text_b) for r in df.select("text_a", "text_b", "near").collect()]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert max(map(abs, errors)) < 0.15


def test_repeated_rows_missing_ids_and_tiny_tables(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c d"), (None, "e f"), (None, "g h")]
    found = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 0, 1, 1, 1]
    assert len({tuple(r) for r in found}) == 4
    only = fingerprint_edits(spark.createDataFrame([(1, "a b c")], "doc_id long, text string")).first()
    assert only.edited_sha256 == hashlib.sha256(b"a ba ").hexdigest() and only.near_next == 1
    assert fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_as_text(spark):
    found = spark.createDataFrame([([1, -1],)], "f array<long>").select(as_text("f")).first()[0]
    assert found == "0" * 15 + "1" + "f" * 16
