import hashlib
import random
import re

import pytest

from marketlens.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(key, text, seed=42):
    """Form, unit count, prefix and middle length, and output, cut from the list of all units."""
    text = text or ""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [1, 3, 7, 1 << 16])
def test_cuts_equal_those_of_the_unit_list(frame_chars):
    rng = random.Random(frame_chars)
    for key in range(400):
        text = "".join(rng.choice("ab<>SPM \t\n  é😀") for _ in range(rng.randrange(30)))
        units, form, prefix, middle, frames = fim.rearrange(key, text, 42, 50, 80, frame_chars)
        assert (units, form, prefix, middle, fim.read(frames)) == by_hand(key, text)
        assert "".join(fim.original(frames, form)) == text


def test_uncut_frames_are_reused():
    text = "word " * 5000
    stored = fim.Frames(text, 1000)
    assert list(stored.between(0, 25000)) == stored.data
    assert list(stored.between(500, 24500))[1:-1] == stored.data[1:-1]


def test_table_of_odd_texts(spark, documents):
    texts = [None, "", " ", "one", "a <P> b c d", "two words " * 40_000, "x" * 200_000, "same text here", "same text here"] * 3
    docs = documents(texts).withColumnRenamed("source", "Form")
    rows = {r.doc_id: r for r in fim.fill_in_middle(docs).collect()}
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"} and "Form" not in rows[0].asDict()
    digests = {r.doc_id: r for r in fim.with_digests(fim.fill_in_middle(docs)).collect()}
    for key, text in enumerate(texts):
        r = rows[key]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, fim.read(r.frames)) == by_hand(key, text)
        assert digests[key].output_sha256 == hashlib.sha256(by_hand(key, text)[-1].encode()).hexdigest()
        assert digests[key].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert fim.with_digests(fim.fill_in_middle(documents([]))).count() == 0
