"""The jobs over a folder of tables: digests, counts, and held-out rows that teach nothing."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from marketlens.llm import jobs

# the credential and the address are made up for the tests
TEXTS = ["the token = abcdefgh12345678 and then mail jo@mail.example now", "", None, "the cat and the dog went home " * 30] + [
    f"the cat number {i} sat on the mat with another cat and thought about the dog" for i in range(40)] + ["the cat and the dog went home " * 30]


@pytest.fixture()
def folder(spark, documents, tmp_path):
    documents([(t, "en", f"s{i % 3}") for i, t in enumerate(TEXTS)]).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_span_digests_and_counts(spark, folder):
    for job, count, span in ((jobs.secret_spans, "n_assign", "assign:4:28"), (jobs.personal_data_spans, "n_email", "email:43:58")):
        rows = {r.doc_id: r for r in job(spark, folder).collect()}
        assert len(rows) == len(TEXTS)
        assert (rows[0][count], rows[0].spans, rows[0].base_sha256) == (1, span, hashlib.sha256(span.encode()).hexdigest())
        assert all(r[count] == 0 and r.base_sha256 == hashlib.sha256(b"").hexdigest() for i, r in rows.items() if i)


def test_held_out_rows_teach_no_language(spark, documents, tmp_path):
    held = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(60)]
    documents([("the cat sat on the mat", "xx" if h else "en", None) for h in held]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.held_out for r in rows] == held and {r.lang_pred for r in rows} == {"en"}


def test_pipeline_keeps_one_copy_of_clean_texts(spark, folder, documents, tmp_path):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= {i for i, t in enumerate(TEXTS[:-1]) if t} and all(r.restored for r in rows)
    assert not any("jo@mail.example" in r.text for r in rows)
    documents([]).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
