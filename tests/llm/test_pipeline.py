"""The stages of the corpus pipeline on odd tables made up here."""

import corpus_pipeline
import pytest

GOOD = ("The committee met on Tuesday to discuss the new library, and most members agreed that reading rooms matter. "
        "Its plans were shown to visitors from {} during the autumn.")


def write_tables(spark, folder, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines int, drops int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("rows", [0, 20])
def test_without_labels_and_languages_clean_texts_stay(spark, scratch, rows):
    towns = "Aarhus Bergen Cork Derby Essen Faro Gent Hull Izmir Jena Kiel Leeds Metz Nice Oslo Pisa Riga Sofia Turin Ulm".split()
    texts = [GOOD.format(f"{town} {' '.join(towns[i:] + towns[:i])}") for i, town in enumerate(towns)][:rows]
    write_tables(spark, scratch, [(i, t, None, "web", len(t), 1, 2) for i, t in enumerate(texts)], [])
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(rows))


def test_null_and_empty_texts_pass_through_every_stage(spark, scratch):
    write_tables(spark, scratch, [(1, None, "en", None, None, 1, 2), (2, "", None, "web", 0, 1, 2), (3, GOOD, "en", "web", 5, 1, 2),
                                  (4, GOOD, "en", "web", 5, 1, 2)], [])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    left = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in left} == {3}
