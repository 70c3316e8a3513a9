import random

import numpy as np
from conftest import ODD_TEXTS, prose

import corpus_pipeline


def test_each_stage_takes_what_it_should(spark, tmp_path):
    rng = random.Random(9)
    shared = prose(rng, 60)  # over 50 words that many made-up documents share
    texts = list(ODD_TEXTS)
    for i in range(300):
        text = prose(rng, 80)
        texts.append(text + " " + shared if i % 10 == 0 else text)
    texts += texts[20:40] + ["漢字" * 50]
    toxic = {i for i in range(60, 300, 4)}
    for i in toxic:
        texts[i] = "blorkface " + texts[i] + " blorkface"  # a made-up insult
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows + rows[15:17], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in range(20, 300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    step, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns
        step.write.parquet(f"{tmp_path}/{len(kept)}")
        step = spark.read.parquet(f"{tmp_path}/{len(kept)}")
        kept.append({r.doc_id: r.text for r in step.collect()})
    everyone = set(range(len(texts)))
    copies = set(range(310, 330))
    assert everyone - kept[0].keys() == toxic
    assert {0, 1, 2} <= kept[0].keys() - kept[1].keys() <= set(range(10))
    assert kept[1].keys() - kept[2].keys() >= copies
    assert len(kept[1].keys() - kept[2].keys() - copies) <= 2
    assert kept[2].keys() == kept[3].keys()
    assert sum(shared[10:-10] in (t or "") for t in kept[2].values()) > 10
    assert sum(shared[10:-10] in t for t in kept[3].values()) == 1

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == kept[3].keys()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert np.isclose(packed.groupby("doc_id")["length"].sum(), packed.groupby("doc_id")["example_tokens"].first()).all()


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
