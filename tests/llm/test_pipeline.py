"""The stages of the corpus pipeline, one after the other, on a small invented corpus."""

import numpy as np

import corpus_pipeline
from tests.llm.test_corpus_operators import prose


def test_stages_take_effect_and_keep_clean_documents(spark, make_docs, tmp_path):
    item = prose(900, 40)
    clean = {i: prose(i, 80) for i in range(300)}
    toxic = {i: prose(i, 40) + " blockhead " + prose(i + 1, 40) for i in range(300, 500)}
    # The address is made up for this test.
    other = {500: clean[7], 501: clean[8] + " extra", 502: prose(502, 300) + " " + item, 503: prose(503, 80) + " jo.ro3@mail.example.com",
             504: None, 505: "", 506: prose(506, 3000)}
    rows = [*{**clean, **toxic, **other}.items(), (None, prose(507, 80)), (0, clean[0])]
    docs = make_docs(rows)
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(500)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.schema == docs.schema, name
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not set(toxic) & set(kept[0]) and len(set(clean) & set(kept[0])) == len(clean)
    assert set(kept[0]) - set(kept[1]) == {500, 501}
    assert set(kept[1]) - set(kept[2]) == {502}
    assert set(kept[2]) == set(kept[3]) and None in kept[3]
    assert [i for i in kept[3] if kept[3][i] != kept[2][i]] == [503] and "jo.ro3" not in kept[3][503]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).toPandas()
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    assert set(pieces.doc_id.dropna()) == {i for i in kept[3] if i is not None}
    assert np.isfinite(pieces.sequence_id).all()


def test_stages_take_an_empty_corpus(spark, make_docs, tmp_path):
    spark.createDataFrame([(i, 1, i % 2) for i in range(4)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_docs([]), str(tmp_path)).count() == 0, name


def test_rows_that_share_an_id_are_judged_one_by_one(spark, make_docs, tmp_path):
    item = prose(900, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    near = prose(3, 80) + " extra"
    rows = [(3, prose(3, 80)), (5, near), (5, prose(5, 80)), (5, prose(5, 80)), (6, prose(6, 80) + " " + item), (6, prose(7, 80)),
            (8, ""), (8, ""), (None, prose(3, 80)), (None, item)]
    docs = make_docs(rows)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert one.schema == docs.schema
    assert sorted(map(str, ((r.doc_id, r.text) for r in one.collect()))) == sorted(map(str, (r for i, r in enumerate(rows) if i not in (1, 3, 7))))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, ((r.doc_id, r.text) for r in clean.collect()))) == sorted(map(str, (r for i, r in enumerate(rows) if i != 4)))
