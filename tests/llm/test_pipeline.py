"""Stages of the corpus pipeline over small made-up rows with nulls and repeats."""

import os

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], COLUMNS)


def test_texts_with_letters_stay_without_labels(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    found = corpus_pipeline.known_languages(spark, _docs(spark, rows), "")
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2]
    labelled = [*rows, (6, "more words of this kind", "und")]
    found = corpus_pipeline.known_languages(spark, _docs(spark, labelled), "")
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2, 6]


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    rows = [(None, one, None), (7, two, "en"), (7, two, "en"), (7, two, "de"), (None, two, "en"), (9, two, "en"), (None, three, "en"), (None, three, "en")]
    found = corpus_pipeline.one_of_each_group(spark, _docs(spark, rows).repartition(3), "")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r["text"], r["doc_id"]) for r in found.collect()) == [(one, None), (two, 7), (three, None)]


def test_columns_of_any_name_stay(spark):
    docs = _docs(spark, [(1, "one", None), (1, "one", None), (2, "two words", "en")]).selectExpr("*", "doc_id + 5 as _row", "lang as key")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r["_row"] for r in found.collect()) == [6, 7]


def test_repeated_text_goes_from_rows_without_an_id_too(spark):
    shared, own = " ".join(f"s{i}" for i in range(90)), [" ".join(f"{i}{name}" for i in range(9)) for name in "abcd"]
    rows = [(1, f"{own[0]}|{shared}", "en"), (None, f"{own[1]}|{shared}", None), (None, own[2], None), (4, None, "de"), (5, own[3], "de")]
    found = corpus_pipeline.without_repeated_text(spark, _docs(spark, rows).repartition(2), "")
    kept = sorted((r["text"], r["n_chars"]) for r in found.collect() if r["text"] is not None)
    assert kept == sorted((t, len(t)) for t in own)
    assert found.where("text is null").count() == 1 and found.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def _extracts(spark, folder):
    item = " ".join(f"question{i}" for i in range(20))
    some = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, some("a", 80), "en"), (2, some("a", 80), "en"), (3, f"{some('b', 40)} {item.upper()}", "en"), (4, f"{some('c', 900)} {item}", "en"),
            (5, "12 !", "en"), (None, some("d", 50), None), (7, None, "de")]
    _docs(spark, rows).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_documents_with_many_benchmark_words_go(spark, tmp_path):
    _extracts(spark, str(tmp_path))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in found.collect()} == {1, 2, 4, 5, None, 7}


def test_the_whole_run(spark, tmp_path):
    _extracts(spark, str(tmp_path))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == {1, 4, None} and len(found) == 3
    assert all(r["exact"] and r["n_tokens"] > 0 for r in found)


def test_tokens_give_the_text_back(spark):
    rows = [(1, "some  words\n", "en"), (2, "", "en"), (3, None, None), (4, "日本 ▁", None)]
    found = corpus_pipeline.as_tokens(spark, _docs(spark, rows), "")
    assert {r["doc_id"]: r["exact"] for r in found.collect()} == dict.fromkeys([1, 2, 3, 4], True)
