"""The corpus pipeline from documents to token files."""

import corpus_pipeline
from orderflow.llm.common import read_corpus


def test_stages_keep_the_documents_columns_and_take_effect(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = read_corpus(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), name.replace(" ", "-"))
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] <= sizes[4] == sizes[5]
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32", "file"]
