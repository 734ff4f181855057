"""The stages from documents to token ids, one after another."""

import corpus_pipeline
from plushlake.llm.storage import saved
from plushlake.sources.tables import read_table


def test_every_stage_keeps_most_clean_documents(spark, sf001, tokenizers_dir):
    docs = read_table(spark, sf001, "documents")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, sf001), name.replace(" ", "-"))
        kept.append(docs.count())
        assert name == "encode" or docs.columns == columns
    everything, good, different, mixed, encoded = kept
    assert 0.6 * everything < good < everything
    assert 0.6 * good < different < good
    assert 0.5 * different < mixed < 0.9 * different
    assert encoded == mixed and docs.columns == ["doc_id", "ids"]
