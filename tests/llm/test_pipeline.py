"""The corpus pipeline as a whole, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from draftlens.session import work_dir


def test_pipeline_keeps_one_of_each_good_document(spark):
    rng = random.Random(7)
    prose, junk = [f"word{i}" for i in range(400)], [f"click{i}" for i in range(40)]
    good = [" ".join(rng.choices(prose, k=200)) for _ in range(60)]
    bad = [" ".join(rng.choices(junk, k=60)) for _ in range(30)]
    texts = good + bad + good[:10] + [good[10] + "!"]
    folder = work_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{folder}/documents.parquet")
    # Half of the documents are labelled; the others are judged by what these teach.
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 90, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    # Of equal texts the last one stays; of the near copies, 10 and 100, either one.
    assert len(kept & {10, 100}) == 1
    assert kept - {10, 100} == set(range(11, 60)) | set(range(90, 100))
    assert all(r["decoded"] == texts[r["doc_id"]] for r in rows)
