"""Language and quality on texts held out, and benchmark passages in documents."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from orderguard.llm import decontamination, language_id, quality_classifier

# Sentences made up for this test.
SENTENCES = {"en": "the house is near the river and people walk there every day with their children",
             "de": "das haus ist nahe am fluss und die leute gehen dort jeden tag mit ihren kindern",
             "es": "la casa está cerca del río y la gente camina allí todos los días con sus hijos"}


def test_language_of_unseen_texts(spark):
    draw = random.Random(1)
    texts = lambda n, least: [(lang, " ".join(draw.sample(s.split(), draw.randrange(least, 12)))) for lang, s in SENTENCES.items() for _ in range(n)]
    model = language_id.fit_language_model(spark.createDataFrame(texts(60, 4) + [(None, "x"), ("en", None)], "lang string, text string"))
    unseen = texts(30, 6) + [("en", "WALKING housed"), ("und", "123 ... \n"), ("und", ""), ("und", None), ("de", SENTENCES["de"] * 3000)]
    got = language_id.identify_language(spark.createDataFrame(unseen, "score string, text string").withColumnRenamed("score", "truth"), model).collect()
    assert len(got) == len(unseen) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == r.truth for r in got) >= 0.95 * len(got)
    assert all(r.lang_pred == "und" for r in got if r.truth == "und")
    nothing = language_id.fit_language_model(spark.createDataFrame([], "lang string, text string"))
    assert language_id.identify_language(spark.createDataFrame([("a b",)], "text string"), nothing).first().lang_pred == "und"


def test_quality_of_unseen_texts(spark):
    draw = random.Random(1)

    def doc(good):
        sentences = [" ".join(draw.sample(SENTENCES["en"].split(), 8)).capitalize() + "." for _ in range(30)]
        if not good:
            sentences[draw.randrange(30)] = "$$$ BUY NOW!!! ### " * 12
        return " ".join(sentences)

    rows = lambda n: [(k % 2, doc(k % 2)) for k in range(n)]
    model = quality_classifier.fit_quality_model(spark.createDataFrame(rows(300) + [(None, "x"), (1, None)], "quality int, text string"))
    got = quality_classifier.score_quality(spark.createDataFrame(rows(100) + [(None, None), (None, "")], "quality int, text string"), model).collect()
    assert len(got) == 102 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in got if r.quality is not None) >= 90
    one_label = quality_classifier.fit_quality_model(spark.createDataFrame([(1, "x")], "quality int, text string"))
    assert one_label is None


def test_quality_features_depend_on_the_text_alone():
    draw = random.Random(4)
    texts = [" ".join(draw.choice("a b c. Dd 12 $$".split()) for _ in range(draw.randrange(400))) for _ in range(30)] + ["", None, "a", "a b", "a b a b a b"]
    owners, together = quality_classifier.passage_features(pa.array(texts))
    for k, text in enumerate(texts):
        assert np.array_equal(together[owners == k], quality_classifier.passage_features(pa.array([text], pa.string()))[1])


def test_passages_of_long_texts_are_as_short_as_others():
    bad = "$" * quality_classifier.PASSAGE_BYTES
    clean = ("the house is near the river " * 20)[:quality_classifier.PASSAGE_BYTES]
    owners, features = quality_classifier.passage_features(pa.array([clean + bad + clean, clean * 150 + bad + clean * 150, None]))
    assert np.bincount(owners).tolist() == [3, 301, 1]
    assert np.allclose(features[1, :-2], features[3 + 150, :-2])


def test_benchmark_items_with_other_numbers_and_names(spark):
    item = "A train leaves the station with Anna at 60 km per hour and Anna travels for 3 hours before it stops for lunch"
    schema = "doc_id long, text string, item_id string"
    filler = "Some words stand before it, as they do in most texts. "
    docs = [(1, filler + item + " " + filler), (2, filler + item.replace("Anna", "Berta").replace("60", "75.5").replace("3 hours", "4 days")),
            (3, filler + item.replace("Anna travels", "Carla travels")), (4, filler * 20), (5, None), (6, ""), (None, item), (1, filler + item + " " + filler)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    docs = spark.createDataFrame([(*d, "x") for d in docs], schema)
    found = {(r.doc_id, r.item_id): r.is_exact for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert {k: v for k, v in found.items() if k[0] != 3} == {(1, 7): True, (2, 7): False, (None, 7): True}
    left = decontamination.without_benchmark_passages(docs, benchmark)
    assert left.columns == docs.columns and {4, 5, 6} <= {r.doc_id for r in left.collect()}
    assert decontamination.find_benchmark_passages(docs, benchmark.where("false")).count() == 0


def test_benchmark_item_with_one_of_two_equal_names_changed(spark):
    item = ("Anna and a friend of hers count boxes in the old hall and so Anna writes down that 12 boxes stand near the door while the others "
            "stand under the long window where nobody looks before Anna says that she will carry the 12 boxes home")
    filler = "Some words stand before it, as they do in most texts. "
    texts = [item.replace("so Anna", "so Carla"), item.replace("that 12", "that 15"), item.replace("Anna", "Carla").replace("12", "15"),
             "They saw that so Anna writes down that 12 boxes and before Carla says that she will"]
    docs = spark.createDataFrame([(k, filler + t) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r.is_exact for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {0: True, 1: True, 2: False}
    assert [r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()] == [3]


def test_benchmark_items_that_are_short_or_full_of_numbers(spark):
    items = {1: "Who wrote the old red book", 2: "What is 5 plus 3", 3: "Sort the numbers 5 3 9 1 4 8 7 into ascending order",
             4: "How far does the train from Paris go"}
    filler = "Some words stand before it, as they do in most texts. "
    texts = [(items[1], {1: True}), (items[2], {2: True}), ("What is 6 plus 3", {}), (items[3], {3: True}),
             ("Sort the numbers 15 13 19 11 14 18 17 into ascending order", {3: False}), ("How far does the train from Rome go", {4: False}),
             ("In the years 15 13 19 11 14 18 17 into ascending", {}), ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", {})]
    docs = spark.createDataFrame([(k, filler + t + ". " + filler) for k, (t, _) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.is_exact for r in found} == {(k, i): exact for k, (_, wanted) in enumerate(texts) for i, exact in wanted.items()}
    assert {r.item_id: r.n_words for r in found} == {1: 6, 2: 5, 3: 13, 4: 8}


def test_short_benchmark_items_count_only_where_they_stand_alone(spark, tmp_path):
    items = [(1, "Yes"), (2, "No. Not at all."), (3, "1789"), (4, "")]
    texts = [("They said yes to all of it and went home.", False), ("Is it open?\nYes\nThank you", True), ("Is it open? Yes. We think so.", True),
             ("Was it late? No, not at all.", True), ("There was no, not at all, light.", False), ("Was it late? No! Not at all. Go on.", True), ("It began in 1789 in the old town", False),
             ("When did it begin? 1789.", True), ("When did it begin? 1790.", False), ("yes", True), ("", False), (None, False)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()}
    assert left == {k for k, (_, leaks) in enumerate(texts) if not leaks}
