"""All stages over the odd little tables: each keeps rows of the one before, and the files hold the mix."""

import os

import corpus_pipeline
from paddock.llm.frames import saved, table


def test_stages_follow_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = table(spark, folder, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, folder), "stage")
        assert after.columns == columns
        assert after.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0 or name == "source mixing"
        assert 0.5 * rows < after.count() < 2 * rows
        docs = after
    held = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert held.count() == docs.count()
