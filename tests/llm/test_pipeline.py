from __future__ import annotations

from collections import Counter

import corpus_pipeline
from scripdesk.scratch import materialize
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text


def test_each_stage_transforms_corpus(spark, tmp_path):
    # The email address and spam text are synthetic test data.
    rows = [
        *((n, generate_text(n, 200), "odd") for n in range(10)),
        (10, generate_text(3, 200) + " appended", "odd"),
        (11, generate_text(11, 200) + " write to someone@example.org", "rare"),
        (12, "buy now " * 100, "odd"),
        *make_edge_case_rows(),
    ]
    documents_df = make_corpus(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == make_corpus(spark, []).dtypes
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)), name)
        stage_outputs.append(documents_df.select("doc_id", "text").collect())
    filtered, deduplicated, redacted, mixed, packed = (
        Counter(row.doc_id for row in stage_rows) for stage_rows in stage_outputs
    )

    assert filtered == Counter([*range(12), -6, -6, -6, None, -(2**62)])
    assert deduplicated == redacted == filtered - Counter([10, -6])
    assert mixed <= deduplicated + deduplicated and mixed[11] == 2
    assert packed.keys() == mixed.keys()
    assert sum(len(row.text) for row in stage_outputs[-1]) == sum(
        len(row.text) for row in stage_outputs[-2]
    )
    assert all(
        row.text.endswith("write to [EMAIL]")
        for row in stage_outputs[-1]
        if row.doc_id == 11
    )


def test_run_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    make_corpus(spark, [(1, None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and "batch_id" in result_df.columns
