"""The whole corpus pipeline on a small invented folder."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(6)
    plain = lambda n=40: " ".join(f"word{rng.integers(0, 900)}" for _ in range(n)) + "."
    item = "how many small red boats leave the old harbour before the storm reaches the northern coast tonight"
    repeated = plain(12)
    texts = {i: plain() + "\n" + plain() for i in range(120)}
    texts |= {i: " ### ".join(plain().split()) for i in range(120, 160)}  # junk
    texts |= {200: texts[7], 201: f"{plain()}\n{item}\n{plain()}", 202: f"{repeated}\n{plain()}", 203: f"{repeated}\n{plain()}"}
    rows = [(i, t, "ab"[i % 2], "mine") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, quality_score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 120 <= i < 160)) for i in texts], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.read_corpus(spark, str(tmp_path), "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert kept["quality classifier"].keys() == texts.keys() - set(range(120, 160))
    lines = kept["line dedup"]
    assert 200 not in lines and lines[203]["text"] == texts[203].split("\n")[1] and lines[202]["text"] == texts[202]
    assert kept["near duplicates"].keys() == lines.keys() and kept["benchmark decontamination"].keys() == lines.keys() - {201}
    mixed = kept["source mixing"].values()
    assert all(r["copies"] > 0 and r["quality_score"] == "mine" for r in mixed) and len(mixed) > 60
