"""Every report over whole tables, and the corpus pipeline, on a small folder and on one without rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import DOCUMENT, prose
from tillscope.llm import quality, reports

PER_DOCUMENT = [
    reports.document_quality, reports.exact_duplicates, reports.source_mix, reports.document_languages, reports.token_files,
    reports.document_pieces, reports.near_duplicates, reports.unique_document_lines,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Made-up documents: 40 of plain prose, two near copies, a repeated text, a junk text, a blank and a missing one."""
    texts = [prose(seed, 70) + "\n" + prose(seed + 100, 30) for seed in range(40)]
    texts += [prose(50, 100), prose(50, 100) + " end", texts[0], "#$% " * 80, " ", None]
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i % 4 else None, None, "own") for i, t in enumerate(texts)]
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{full}/documents.parquet")
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{empty}/documents.parquet")
    return full, empty, {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("report", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_per_document(spark, folders, report):
    full, empty, texts = folders
    assert sorted(r.doc_id for r in report(spark, full).select("doc_id").collect()) == sorted(texts)
    assert report(spark, empty).collect() == []


def test_corpus_of_short_texts_only(spark):
    short = spark.createDataFrame([(1, "too short", None, None, None, None), (2, None, None, None, None, None)], DOCUMENT)
    assert [(r.row.doc_id, r.kept) for r in quality.judge(short).orderBy("row.doc_id").collect()] == [(1, False), (2, False)]


def test_licence_notices_of_clean_documents(spark, folders):
    assert [reports.license_notices(spark, folder).count() for folder in folders[:2]] == [0, 0]


def test_pipeline(spark, folders):
    full, empty, texts = folders
    made = corpus_pipeline.run(spark, full)
    kept = {r.doc_id for r in made.select("doc_id").collect()}
    assert kept and made.where(F.size("ids") == 0).where("text <> ''").count() == 0
    assert not kept & {43, 44, 45}  # junk, blank and missing texts
    assert len(kept & {40, 41}) <= 1
    assert made.columns == [*DOCUMENT.replace(" long", "").replace(" string", "").split(", "), "ids"]
    assert corpus_pipeline.run(spark, empty).count() == 0
