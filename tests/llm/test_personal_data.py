import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm import personal_data
from marketlens.llm.spans import in_order

# all addresses and numbers here are made up for the tests
CARD = "4111 1111 1111 1111"


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return in_order([(k, m.start(), m.end()) for k, m in found], personal_data.KINDS)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", "example.com", "1", "25", "10.0.0.7", "300", CARD, "+1 (555) ", "555-0100", " ", "é", "\n"]), max_size=12))
def test_patterns_equal_the_plain_expressions(parts):
    assert personal_data.pattern_spans("".join(parts)) == plain("".join(parts))


def test_contexts_find_unseen_identifiers(documents):
    seen = [f"then call me at +1 555 01{i:02d} {i:03d}0 today" for i in range(12)]
    unseen = ["please call me at 555-019-9876 today", "the order no 555-019-9876x5 went out"]
    rows = personal_data.find(documents(seen + seen[:1] * 9 + unseen + [None, ""]), ["doc_id", "text"]).collect()
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in rows}
    assert len(found) == 25 and all(len(found[i]) == 1 for i in range(21))
    assert found[21] == [("phone", "555-019-9876")] and found[22] == found[23] == found[24] == []


def test_contexts_find_grouped_numbers_and_handles(documents):
    seen = [f"please write to user{i}@mail{i}.example soon" for i in range(20)] + [f"account no: +49 30 55{i:02d} 01{i:02d}" for i in range(20)]
    unseen = ["please write to jane_doe soon", "please write to us", "account no: DE89 3704 0044 0532 0130 00", "account no: (555) 123 4567",
              "account no: 123 45 6789, thanks", "the number: 123 45 6789"]
    rows = personal_data.find(documents(seen + unseen), ["doc_id", "text"]).filter("doc_id >= 40").orderBy("doc_id").collect()
    found = [[(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in rows]
    assert found == [[("email", "jane_doe")], [], [("phone", "DE89 3704 0044 0532 0130 00")], [("phone", "(555) 123 4567")], [("phone", "123 45 6789")], []]


def test_copies_of_one_document_make_no_pattern(documents):
    docs = documents(["ring me at +1 555 0100 200 now"] * 20 + ["ring me at 1234567 now"])
    assert [len(r.spans) for r in personal_data.find(docs, ["doc_id"]).orderBy("doc_id").collect()] == [1] * 20 + [0]


def test_masked_texts_keep_all_else(documents):
    docs = documents([f"mail a.b@example.com or {CARD}.", None, "", "clean"]).withColumn("spans", F.lit("own")).withColumn("base", F.lit(1))
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["mail <email> or <card>.", None, "", "clean"]
    assert {r.spans for r in masked.collect()} == {"own"}


def test_long_texts_and_empty_table(documents):
    assert [personal_data.pattern_spans(t) for t in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "@" * 300_000, "+1" + " " * 100_000)] == [[]] * 2 + [
        personal_data.pattern_spans("1." * 100_000)] + [[]] * 2
    assert personal_data.mask(documents([])).count() == 0
