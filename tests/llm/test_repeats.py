import random
from collections import Counter

import pytest

from marketlens.llm import repeats


def by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append(edges)
    return out


def corpus():
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared = [some(n) for n in (199, 200, 201, 260, 700, 1500)]
    texts = [None, "", "short", some(190), "ab" * 400, "z" * 200, "z" * 201]
    for i in range(60):
        parts = [some(rng.randrange(400))]
        for _ in range(rng.randrange(4)):
            piece = rng.choice(shared)
            cut = rng.randrange(len(piece) // 2) if rng.random() < 0.5 else 0
            parts += [piece[cut:len(piece) - rng.choice([0, 0, 1, cut // 3])], some(rng.randrange(300))]
        texts.append("".join(parts))
    return texts + texts[-3:]


@pytest.mark.parametrize("large", [20_000, 3])
def test_passages_equal_a_search_by_hand(documents, monkeypatch, large):
    monkeypatch.setattr(repeats, "_LARGE", large)
    texts = corpus()
    rows = repeats.repeated_passages(documents(texts)).orderBy("doc_id").collect()
    assert [r.passages for r in rows] == by_hand(texts, 200)


def test_stretches_of_a_common_start_are_never_gathered(documents, monkeypatch):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choices("abcdefgh", k=n))
    common, most = some(60), []
    texts = [some(180) + common + some(180) for _ in range(60)]
    texts += [some(9) + texts[0][30:300] + some(9)]
    by_start = repeats._compared_by_start

    def watched(pieces, length):
        most.append(max([r["count"] for r in pieces.groupBy("start").count().collect()], default=0))
        return by_start(pieces, length)

    monkeypatch.setattr(repeats, "_LARGE", 10)
    monkeypatch.setattr(repeats, "_compared_by_start", watched)
    rows = repeats.repeated_passages(documents(texts)).orderBy("doc_id").collect()
    assert [r.passages for r in rows] == by_hand(texts, 200) and rows[0].passages
    assert len(most) == 1 and most[0] <= 10


def test_batches_are_matched_against_earlier_levels(spark):
    family, seen = repeats.IndexFamily(), set()
    for k, starts in enumerate([[1, 2, 2, 3], [3, 4], [5], [1, 5, 6, 6], [7, 4, 2], []]):
        found = family.add(spark.createDataFrame([(s,) for s in starts], "start bigint"))
        assert sorted(r.start for r in found.collect()) == sorted({s for s in starts if s in seen or starts.count(s) > 1})
        seen |= set(starts)
        assert sorted(family.levels) == [r for r in range(4) if (k + 1) >> r & 1]
        assert {r.start for level in family.levels.values() for r in level.collect()} == seen


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_number_of_batches_changes_nothing(documents, batches):
    texts = corpus()[:40]
    rows = repeats.repeated_passages(documents(texts), batches=batches).orderBy("doc_id").collect()
    assert [r.passages for r in rows] == by_hand(texts, 200)


def test_rest_and_empty_table(documents):
    assert repeats.digest_of_rest("abcdef", [1, 3])[:3] == (6, 2, 1)
    assert repeats.repeated_passages(documents([])).count() == 0
