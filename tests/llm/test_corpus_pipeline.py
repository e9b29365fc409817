from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from corpus_pipeline import STAGES, run, run_resumable
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

BENCHMARK_TEXT = prose(30, "benchmark")


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, "item_id long, text string", [(0, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, library_ids):
    clean_texts = {doc_id: prose(200, doc_id) for doc_id in range(8)}
    rows = [(doc_id, f"Sign up today\n{text}") for doc_id, text in clean_texts.items()]
    rows += [
        (10, "too short"),
        (11, "buy now " * 40),
        (12, clean_texts[0]),
        (13, f"{clean_texts[1]} and little more"),
        (14, f"{prose(100, 'leak')} {BENCHMARK_TEXT}"),
        # Dummy password for testing only.
        (15, f"{prose(20, 'secret')} password=madeup123"),
        (16, None),
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    token_ids_by_doc = defaultdict(list)
    for segment in run(spark, folder).orderBy("start").collect():
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    expected = clean_texts | {15: f"{prose(20, 'secret')} password=[REDACTED]"}
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_rows(spark, folder):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, tmp_path_factory
):
    data_dir = str(tmp_path)
    output_dir = tmp_path_factory.mktemp("stages")
    texts = [
        prose(50, 0),
        prose(50, 0),
        prose(50, 1),
        f"{prose(50, 2)} {BENCHMARK_TEXT}",
        "too short",
    ]
    table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(AnalysisException, match="benchmark"):
        run_resumable(spark, data_dir, str(output_dir))
    completed_paths = {str(path) for path in output_dir.glob("*/rows")}

    table(spark, "item_id long, text string", [(0, BENCHMARK_TEXT)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    report = run_resumable(spark, data_dir, str(output_dir))
    assert {entry["path"] for entry in report[:2]} == completed_paths
    assert [entry["rows"] for entry in report[:4]] == [4, 3, 2, 2]
    assert_rows(
        spark.read.parquet(report[-1]["path"]).select("doc_id").distinct(), [(0,), (2,)]
    )

    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{data_dir}/other/documents.parquet"
    )
    with pytest.raises(ValueError, match="other tables"):
        run_resumable(spark, f"{data_dir}/other", str(output_dir))


CLEAN_TEXT = prose(30, "good")
RETAINED_TEXTS_BY_STAGE = {
    "quality_rules": [CLEAN_TEXT, CLEAN_TEXT],
    "near_duplicates": [*EDGE_CASE_TEXTS, CLEAN_TEXT],
    "decontamination": [*EDGE_CASE_TEXTS, CLEAN_TEXT, CLEAN_TEXT],
    "secret_scan": [*EDGE_CASE_TEXTS, CLEAN_TEXT, CLEAN_TEXT],
}


@pytest.mark.parametrize("name", RETAINED_TEXTS_BY_STAGE)
def test_stage_handles_edge_cases_and_preserves_input_columns(spark, folder, name):
    def make_rows(texts: list) -> list[tuple]:
        return [
            (None, text, None, None, None if text is None else len(text))
            for text in texts
        ]

    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            make_rows([*EDGE_CASE_TEXTS, CLEAN_TEXT, CLEAN_TEXT]),
        ),
        "kept",
        "contaminated",
        "secrets",
    )
    result_df = dict(STAGES)[name](spark, docs_df, folder).cache()
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select(*docs_df.columns[:5]), make_rows(RETAINED_TEXTS_BY_STAGE[name])
    )
    assert_rows(
        result_df.select("kept", "contaminated", "secrets").distinct(), [("mine",) * 3]
    )
    assert_conflicting_columns_preserved(result_df)
    result_df.unpersist()
