"""The stages of the corpus pipeline on small made-up documents."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, removed_lines string, toxicity_score string"


@pytest.fixture
def docs(spark):
    texts = ["one two three", None, "", "four five six\nseven", "eight"]
    return spark.createDataFrame([(i, t, len(t or ""), f"r{i}", f"t{i}") for i, t in enumerate(texts)], COLUMNS)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, None)], [(0, 1), (3, 1)]])
def test_labels_of_one_kind_drop_nothing(spark, docs, labels, tmp_path):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(map(tuple, corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()), key=lambda r: r[0]) == sorted(map(tuple, docs.collect()), key=lambda r: r[0])


def test_line_stage_keeps_columns_with_its_own_names(spark, docs):
    passage = "\n".join(f"made up line {i} with some words in it" for i in range(12))
    rows = [(10, passage + "\nfirst", 0, "mine", "x"), (11, "second\n" + passage, 0, "yours", "y")]
    found = corpus_pipeline.drop_repeated_lines(spark, docs.union(spark.createDataFrame(rows, COLUMNS)), "")
    assert found.columns == docs.columns
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[11].text == "second" and by_id[11].n_chars == 6 and by_id[11].removed_lines == "yours"
    assert len(by_id) == 7 and by_id[10].text.startswith("made up") and by_id[0].removed_lines == "r0"
