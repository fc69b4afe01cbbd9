import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketlens.llm import jobs, subwords

TEXTS = ["Hello world", " two  spaces   here ", "tab\tline\n\nend", "漢字かな 😀 ü", "", "a", " ", "internationalisation antidisestablishmentarianism",
         "def f(x):\n    return {'a': 1}", "aaaaaaaaaaaaaaaaaaaaaaaaa", "Ciónciasdo ñdoja; Höhe über 1234567890", "\x00\x7f", "x" * 3000]


@pytest.fixture(scope="module")
def model():
    return subwords.read_model()


def made_up_texts():
    rng = random.Random(2)
    for _ in range(400):
        yield "".join(rng.choices(["th", "e", "ing", " ", "  ", "Re", "ß", "é", "7", ".", "\n", "st", "on", "qu", "zz", "漢"], k=rng.randrange(1, 60)))


def test_ids_equal_the_models_own(model):
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in [*TEXTS[:-2], *made_up_texts()]:
        assert subwords.compiled(model).encode(text) == own.encode(text), text


def test_round_trip(documents, model):
    texts = [*TEXTS, *made_up_texts(), None]
    docs = documents(texts).withColumn("N_TOKENS", F.lit("own"))
    encoded = subwords.encode(docs, model)
    rows = subwords.decode(encoded, model).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts
    assert rows[-1].token_ids is None and rows[4].token_ids == [] and all(r.n_tokens == len(r.token_ids or []) for r in rows)
    assert subwords.encode(documents([]), model).count() == 0


def test_job_decodes_what_it_encodes(spark, documents, tmp_path):
    texts = ["Hello world", "漢字 😀", "", "a mark \u2581 of its own", None]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [*texts[:3], "a mark   of its own", None]
    assert [r.restored for r in rows] == [True, True, True, False, None]
    assert [r.n_tokens for r in rows] == [len(r.token_ids or []) for r in rows]


def test_cheapest_path_without_merges(model):
    transducer = subwords.Transducer(model)
    transducer.merges = False

    def cheapest(word):
        if not word:
            return 0.0
        return min(transducer.costs.get(word[:k], subwords._SPELT if k == 1 else float("inf")) + cheapest(word[k:]) for k in range(1, len(word) + 1))

    for word in ("▁theory", "stands", "▁▁ab", "qüz"):
        assert sum(transducer.costs.get(p, subwords._SPELT) for p in transducer.path(word)) == cheapest(word)
