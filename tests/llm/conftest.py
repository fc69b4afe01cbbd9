"""Makes this package importable in Spark's Python workers too."""

import os
import pathlib

import pytest

ROOT = str(pathlib.Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, or from (text, lang, source) rows; ids start at 0."""
    def build(rows):
        rows = [(r, None, None) if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, (t, lang, s) in enumerate(rows)], DOCUMENT)

    return build
