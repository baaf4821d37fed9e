"""Quality and language models on documents that they have not learned from."""

import itertools
import math
import random

import corpus_pipeline
from pyspark.sql import functions as F

from meterlake.llm import jobs, language, quality
from meterlake.sources.tables import table_path


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(table_path(sf001, "labels"))
    rows = jobs.text_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], "doc_id long, text string")
    assert quality.fit_quality(docs, docs.select("doc_id", F.lit(None).alias("quality"))) is None
    labels = spark.createDataFrame([(1, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    for model in (None, quality.fit_quality(docs, labels)):
        scores = [r[0] for r in docs.select(quality.quality_score(spark, model)("text")).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_quality_depends_on_words(spark):
    draw = random.Random(3)
    # Made-up texts: advertising and prose with words of the same case and marks, repeated equally often.
    kinds = ["winner casino bonus prize jackpot credit cheap pills offer click free cash".split(),
             "river teacher garden winter history letter music bridge forest window paper stone".split()]
    rows = [(i, " ".join(draw.sample(kinds[i % 2], 8)), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 160").select("doc_id", "quality"))
    found = docs.where("doc_id >= 160").select("quality", quality.quality_score(spark, model)("text").alias("score")).collect()
    assert sum((r.score >= jobs.GOOD_QUALITY) == r.quality for r in found) >= 0.95 * len(found)


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    rows = jobs.text_language(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and text is not null").collect()
    assert len(rows) > 50
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95


def test_forward_pass_sums_all_segmentations():
    model = language.PieceModel(["x"], {"a": (0.5,), "b": (0.2,), "ab": (0.1,)}, (0.01,))
    scores = model.word_scores(["aB1", "a" * 20_000, "12", "aé"])[:, 0]
    assert abs(scores[0] - math.log(0.5 * 0.2 + 0.1)) < 1e-12
    assert scores[1] < -13_000  # far below the smallest float
    assert scores[2] == 0 and abs(scores[3] - math.log(0.5 * 0.01)) < 1e-12
    assert model.predict([None, "", "12 !"]) == [("und", 0.0)] * 3 and model.predict([]) == []


def test_forward_pass_matches_listing_every_segmentation():
    draw = random.Random(5)
    pieces = {"".join(p): (draw.random(), draw.random()) for n in (1, 2, 3) for p in itertools.product("abß", repeat=n)
              if draw.random() < 0.6}
    model = language.PieceModel(["x", "y"], pieces, (0.01, 0.02))

    def total(word: str, lang: int) -> float:
        chance = lambda piece: pieces.get(piece, (0.01, 0.02) if len(piece) == 1 else (0, 0))[lang]
        return sum(chance(word[:n]) * total(word[n:], lang) for n in range(1, min(3, len(word)) + 1)) if word else 1.0

    words = ["".join(draw.choices("abß你", k=draw.randint(1, 9))) for _ in range(200)]
    for word, row in zip(words, model.word_scores(words), strict=True):
        assert all(math.isclose(row[lang], math.log(total(word, lang)), abs_tol=1e-9) for lang in (0, 1))


def test_long_pieces_count(spark):
    model = language.PieceModel(["x"], {"a": (0.5,), "b": (0.2,), "abbab": (0.1,), "bbabaabb": (0.3,)}, (0.01,))
    score = model.word_scores(["abbabaabb"])[0, 0]
    assert math.isclose(score, math.log(0.5 ** 4 * 0.2 ** 5 + 0.1 * 0.5 ** 2 * 0.2 ** 2 + 0.5 * 0.3))
    # Both languages use the same letters and pairs equally often; only the long pieces differ.
    docs = spark.createDataFrame([("abcabd abdabc", "x"), ("abcabc abdabd", "y")], "text string, lang string")
    model = language.fit_languages(docs, ["▁abcabd", "abdabc", "abcabc", "abdabd", *"abcd"])
    assert [lang for lang, _ in model.predict(["abcabd", "abdabd"])] == ["x", "y"]


def test_copies_teach_a_language_once(spark):
    texts = [(f"{letter}a {letter}b", letter) for letter in "cdefghij"]
    once, copied = (language.fit_languages(spark.createDataFrame(texts * n, "text string, lang string"), [*"abcdefghij"], 5)
                    for n in (1, 50))
    assert copied.langs == once.langs == [*"cdefghij"]
    assert (copied.chances == once.chances).all()


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, ["te", "xt"])
    assert docs.select(language.identify(spark, model)("text")["lang_pred"]).distinct().collect() == [("und",)]


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    labels = spark.read.parquet(table_path(sf001, "labels"))
    left = packed.select("doc_id").distinct().join(labels, "doc_id")
    assert left.where("quality = 0").count() <= 0.05 * labels.where("quality = 0").count()
    assert left.where("quality = 1").count() >= 0.8 * labels.where("quality = 1").count()
