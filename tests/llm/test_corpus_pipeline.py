"""All stages of the corpus pipeline on small tables made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_follow_each_other(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", None, "", "#$% " * 300]
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, COLUMNS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = [(i, 1, 0) for i in range(50) if some]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert len(ids) > 40 and not ids & {60, 61, 62, 63, 64}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
