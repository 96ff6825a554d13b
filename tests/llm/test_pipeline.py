"""The whole pipeline on a small made-up corpus with planted cases."""

from __future__ import annotations

import corpus_pipeline


def test_planted_cases_go_and_clean_documents_stay(spark, prose, tmp_path):
    shared, leak = prose(70, 1), prose(40, 2)
    docs = {i: prose(80, 100 + i) for i in range(200)}
    toxic = range(0, 60, 2)
    for i in toxic:
        docs[i] = docs[i].replace(" ", " grumpfla ", 2)  # a made-up slur
    docs[150] = docs[70] + " one more end"
    docs[151] = docs[71]
    docs[152] = docs[72] + "\n" + shared
    docs[153] = docs[73][:200] + "\n" + shared + "\n" + docs[153]
    docs[154] = docs[154] + " " + leak
    docs[155], docs[156] = None, ""
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # 152 repeats document 72 but is the first with the shared passage, which stays there.
    names = [name for name, _ in corpus_pipeline.STAGES]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert names == ["quality", "repeated_passages", "near_duplicates", "decontamination", "packing"]
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(docs) - set(toxic) - {150, 151, 154}
