"""Repeated rows, clashing column names, short labelled texts and the whole
pipeline. All texts here are made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crewpay.llm import language, mixing, queries, repeated_lines, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"


def _prose(rng, words, n):
    return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n // 12))


def test_repeated_rows_are_cut_alike(spark):
    rng = random.Random(8)
    lines = ["\n".join(f"{i} {rng.random()} " + "so many words " * 3 for i in range(40)) for _ in range(2)]
    rows = [(1, lines[0]), (1, lines[0]), (1, lines[1]), (2, f"{lines[0]}\nown line"), (2, "other text")]
    names = ("own", "_own", "_cut", "_lines", "pos", "rank", "size", "m")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit(n) for n in names})
    found = repeated_lines.without_repeated_runs(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in found.collect()) == sorted([*rows[:3], (2, "own line"), rows[4]])
    assert {tuple(r[n] for n in names) for r in found.collect()} == {names}


def _without_plain_runs(docs, words):
    """The same by brute force: every run of lines with enough words whose first
    copy is elsewhere is cut."""
    split = [(i, text.split("\n")) for i, text in docs]
    first, gone = {}, set()
    for i, lines in split:
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split(" ")) for line in lines[a:b]) >= words:
                    at = first.setdefault(tuple(lines[a:b]), (i, a))
                    if at[0] != i or a >= at[1] + b - a:
                        gone.update((i, k) for k in range(a, b))
    return {i: "\n".join(line for k, line in enumerate(lines) if (i, k) not in gone) for i, lines in split}


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(5)
    pool = ["a b c", "d e", "f g h i", "j", "k l m n o"]
    docs = [(i, "\n".join(rng.choices([*pool, f"own {i}"], [5, 5, 5, 3, 3, 6], k=rng.randrange(1, 12)))) for i in range(60)]
    found = repeated_lines.without_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), words=9)
    assert {r.doc_id: r.text for r in found.collect()} == _without_plain_runs(docs, 9)


def test_mix_keeps_columns_with_names_of_its_own(spark):
    names = ("_source", "_place", "_own", "place", "_block", "_blocks")
    rows = [(i, "x" * 50, "ab"[i % 2]) for i in range(40)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({n: F.lit(n) for n in names})
    found = mixing.in_mixed_order(docs, block=100)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.source) for r in found.collect()) == sorted(rows)
    assert {tuple(r[n] for n in names) for r in found.collect()} == {names}


@pytest.mark.parametrize("toxic", [0, 1, None])
def test_labels_of_one_kind_predict_nothing(spark, toxic):
    docs = spark.createDataFrame([(i, "De. some text") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i in range(20)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert [(r.score, r.predicted) for r in found] == [(0.0, 0)] * 20


def test_short_and_empty_labelled_texts_are_learned_from(spark):
    texts = ["De.", "", " ", None, "A", "lorem ipsum dolor", "vilething lorem"]
    rows = [(i, texts[i % 7], "xx" if i % 7 < 4 else "yy", int(i % 7 in (0, 6))) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(9)
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, docs)).collect()
    assert len(found) == 70 and all(0 <= r.score <= 1 for r in found)
    empty = docs.where("lang = 'yy' or text = ''")
    assert language.learn_languages(empty).languages == ["yy"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(6)
    words = {"xx": [f"thra{i}" for i in range(60)], "yy": [f"ñoca{i}" for i in range(60)]}
    rows = [(i, _prose(rng, words["xy"[i % 2] * 2], 120), "xy"[i % 2] * 2, f"s{i % 3}") for i in range(150)]
    rows = [(i, t + " vilething" * (i % 5 == 0), lang, s) for i, t, lang, s in rows]
    run = _prose(rng, words["xx"], 72)
    rows += [(200, f"{run}\n{_prose(rng, words['xx'], 60)}", "xx", "s0"), (201, f"{run}\n{_prose(rng, words['xx'], 60)}", "xx", "s1")]
    rows += [(300, rows[2][1].replace("thra1 ", "thra2 ", 1).replace("\n", " "), "xx", "s2")]
    rows += [(301, None, "xx", "s0"), (302, "", None, None), (303, "漢字 " * 60, None, "s1")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: (text, lang) for i, text, lang, _ in rows}


def test_classifiers_hold_labels_out(spark, corpus, monkeypatch):
    folder, rows = corpus
    learned = []
    monkeypatch.setattr(toxicity, "learn_toxicity", lambda docs, labels: learned.append({r.doc_id for r in labels.collect()}))
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, model: docs.selectExpr("doc_id", "0 score", "0 predicted"))
    found = queries.toxicity_scores(spark, folder).collect()
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {r.doc_id for r in found if r.held_out} == held and learned == [set(range(150)) - held]
    learn = language.learn_languages
    monkeypatch.setattr(language, "learn_languages", lambda docs: learned.append({r.doc_id for r in docs.collect()}) or learn(docs))
    found = queries.document_languages(spark, folder).collect()
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {r.doc_id for r in found if r.held_out} == held and learned[1] == set(rows) - held
    assert [(r, rows[r.doc_id][1]) for r in found if r.doc_id < 150 and r.lang_pred != rows[r.doc_id][1]] == []


def test_pipeline_from_documents_to_sequences(spark, corpus):
    folder, rows = corpus
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces.doc_id) == {*range(150), 200, 201} or set(pieces.doc_id) == {*range(150), 200, 201, 300} - {2}
    whole = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "first"})
    assert (whole.length == whole.doc_tokens).all()
    assert whole.length[201] < 0.7 * whole.length[200]
