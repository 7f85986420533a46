"""All stages in a row, on made-up documents whose ids are missing or repeated."""

import os

import numpy as np

import corpus_pipeline

WORDS = [f"{a}{b}" for a in "bread river garden market winter letter school bridge".split() for b in ("", "s", "er", "ing", "ly")]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), n))


def test_stages_treat_each_row_by_itself(spark, scratch):
    clean = [(i, prose(i)) for i in range(60)]
    passage = " ".join(prose(500).split()[:30])
    copies = [(None, prose(100)), (None, prose(100)), (7, prose(100)), (7, prose(100))]
    leaked = [(7, f"{prose(200)} {passage} {prose(201)}"), (None, f"{prose(202)} {passage}"), (None, prose(203))]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in clean + copies + leaked + [(8, "# # #"), (None, None)]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    texts = sorted(r.text for r in docs.collect())
    assert texts == sorted([t for _, t in clean] + [prose(100), f"{prose(200)} {prose(201)}", prose(202), prose(203)])
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.count() == len(texts) and os.environ["TOKENIZER_DIR"]
