import corpus_pipeline
from tickpulse.llm.texts import table


def test_stages_keep_the_columns_and_run_in_order(spark, data_root):
    data = f"{data_root}/sf0.01"
    docs = table(spark, data, "documents")
    mixed = corpus_pipeline.run(spark, data)
    assert mixed.columns == docs.columns
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "line dedup", "near-duplicate removal", "benchmark decontamination", "source mix"]
    rows = mixed.select("doc_id").collect()
    assert 0.5 * docs.count() < len({r["doc_id"] for r in rows}) < len(rows) < 1.5 * docs.count()
    labels = {r["doc_id"]: r["quality"] for r in table(spark, data, "labels").collect()}
    assert sum(labels.get(r["doc_id"]) == 0 for r in rows) < 0.02 * len(rows)


def test_an_empty_corpus_stays_empty(spark, tmp_path, data_root):
    for name in ("documents", "labels", "benchmark"):
        table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
