"""Every pipeline stage keeps odd tables and columns whole."""

import pytest
from rows import documents, text

import corpus_pipeline

CLASHING = "score nats rejected lang_pred n_scored _body document _row _copy _r _n passes fp k"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_columns_alone(spark, tmp_path, name, stage):
    texts = [text(i, 40) for i in range(30)] + [None, "", text(1, 40)]
    documents(spark, texts, [*range(31), None, None], extra=CLASHING).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    found = stage(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert found.exceptAll(docs.unionByName(docs).unionByName(docs).unionByName(docs)).count() == 0
    if name != "mixed sources":  # a mixture may leave some out to meet its weights
        assert {r.text for r in found.collect()} >= {text(i, 40) for i in range(2, 30)}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
