import hashlib
import random

import numpy as np
import pytest

from marketlens.llm import fingerprints as fp
from marketlens.llm.shingles import shingle_hashes


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_shingles_of_short_and_repeated_texts():
    assert len(shingle_hashes("a b c d", 3)) == 2 and len(shingle_hashes("a a a a a", 3)) == 1
    assert len(shingle_hashes("a b", 3)) == 1 and len(shingle_hashes(None, 3)) == len(shingle_hashes(" \t", 3)) == 0
    assert shingle_hashes("A b\x0bC", 3).tolist() == shingle_hashes("a  b\nc", 3).tolist()
    assert shingle_hashes("a b c", 3)[0] != shingle_hashes("c b a", 3)[0]


def test_estimates_are_close():
    a, b = words(4000, 1), words(4000, 2)
    x, y = " ".join(a), " ".join(a[:2000] + b)
    sx, sy = fp.sketch(x, 1024), fp.sketch(y, 1024)
    hx, hy = set(shingle_hashes(x, 5).tolist()), set(shingle_hashes(y, 5).tolist())
    assert fp.resemblance(sx, sy, 1024) == pytest.approx(len(hx & hy) / len(hx | hy), abs=0.05)
    assert fp.containment(sx, sy, 1024) == pytest.approx(len(hx & hy) / len(hx), abs=0.1)
    assert fp.distinct_shingles(sy, 1024) == pytest.approx(len(hy), rel=0.12)
    assert fp.decoded(fp.encoded(sx)).tolist() == sx.tolist()
    assert fp.resemblance(fp.sketch(""), fp.sketch(None)) == 1 and fp.resemblance(sx, fp.sketch("")) == 0


def test_merged_sketches_equal_the_sketch_of_all(documents):
    texts = [" ".join(words(300, s)) for s in range(8)] + [None]
    docs = documents([(t, None, "hot") for t in texts])
    merged = fp.merge_sketches(fp.with_sketches(docs), ["source"]).collect()
    every = np.unique(np.concatenate([fp.sketch(t, 10**6) for t in texts]))[:fp.SIZE]
    assert [r.sketch for r in merged] == [every.tolist()]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_edited_copies(spark, block):
    texts = ["Ünï one two three four five six", None, "short", "", "last 漢字 text of several words that goes on"] * 3
    ids = [5 * i - 7 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    following = {r.doc_id: (r.text, r.next_text) for r in fp.with_next_text(docs, block).collect()}
    plain = [t or "" for t in texts]
    assert following == {i: (t, n) for i, t, n in zip(ids, plain, plain[1:] + plain[:1])}
    for r in fp.compare_with_edits(docs).collect():
        text, after = following[r.doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.edited_fingerprint == fp.encoded(fp.sketch(edited))


def test_repeated_ids_one_row_and_no_row(documents):
    docs = documents(["a b c d e f"])
    row = fp.compare_with_edits(docs.unionAll(docs)).collect()
    assert len(row) == 2 and row[0].near_next == 1
    assert fp.compare_with_edits(docs).count() == 1
    assert fp.compare_with_edits(documents([])).count() == 0
