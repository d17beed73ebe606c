"""Every operator on NULLs, repeated rows, clashing column names and empty tables. The rows are made up for the tests."""

import pytest

import corpus_pipeline
from weekdelta.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, row string"
TABLES = {
    "documents": (DOCUMENTS, [
        (1, "the same text " * 30, "en", None, 3, 1.0, "x", "y"), (1, "the same text " * 30, "en", None, 3, 1.0, "x", "y"),
        (None, None, None, None, None, None, None, None), (2, "", "", "", 0, 0.0, "", ""),
        (3, "word " * 40_000, "de", "a", 1, 1.0, "x", "y"), (4, "7 8 9", None, "b", 5, 1.0, "x", "y")]),
    "pages": ("page_id long, url string, host string, score string", [
        (1, "http://a.net/x", "h", "s"), (1, "http://a.net/x", "h", "s"), (None, None, None, None)]),
    "benchmark": ("item_id long, text string", [(1, "the same text the same text the same"), (None, None), (2, "")]),
    "labels": ("doc_id long, quality int, toxic int", [(1, 1, 1), (1, 1, 1), (2, 0, 0), (None, None, None), (99, 1, 1)]),
}
JOBS = {
    queries.url_verdicts: "pages", queries.near_duplicate_groups: "documents", queries.token_counts: "documents",
    queries.encoded_documents: "documents", queries.toxicity_scores: "documents", queries.languages: "documents",
    queries.language_model_scores: "documents", queries.quality_rules: "documents", queries.resampled_documents: "documents",
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(request.param))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows if request.param == "odd" else [], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_result_for_every_row(spark, folder, job):
    assert len(job(spark, folder).collect()) == queries.table(spark, folder, JOBS[job]).count()


def test_passages_and_pipeline(spark, folder):
    empty = queries.table(spark, folder, "documents").isEmpty()
    assert {r.doc_id for r in queries.benchmark_passages(spark, folder).collect()} == (set() if empty else {1})
    columns = queries.table(spark, folder, "documents").columns
    docs = queries.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == columns
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "piece_ids", "n_pieces", "restored"]
