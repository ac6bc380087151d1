"""Corpus operators against brute force, round trips and held-out rows. All
texts and vectors here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crewpay.llm import (
    language,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    piece_counts,
    repeated_lines,
    shingles,
    top_scores,
    toxicity,
    warc,
)
from crewpay.llm.components import components
from crewpay.llm.token_ids import TokenIds

ODD = [(1, None, "a"), (2, "", None), (3, " \n", "a"), (4, "one", "b"), (5, "Two words", "b"), (5, "Two words", "b")]


def _docs(spark, rows, *more):
    names = "doc_id long, text string, source string"
    # Columns that operators use as names for their own results.
    return spark.createDataFrame(rows, names).withColumns({c: F.lit(7) for c in ("kept", "score", "n", "bands", "pos")})


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, 100 + i) for i in range(1, 40)]
    found = components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    assert {r.id: r.component_id for r in found} == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = list(ODD)
    for i in range(10, 130):
        words = list(base)
        for _ in range(rng.randrange(0, 14)):
            words[rng.randrange(150)] = f"x{rng.randrange(9999)}"
        rows.append((i, " ".join(words), "a"))
    found = near_duplicates.near_duplicates(_docs(spark, rows), 3, 85).collect()

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[b] > group[a]:
                    group[b], changed = group[a], True
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_pairs_at_the_threshold_share_a_band():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 85, 100):
        pairs = []
        for _ in range(2000):  # 200 shingles in all, percent of them in both sets
            values = rng.integers(0, 2**64, 200, dtype=np.uint64)
            own = (200 - 2 * percent) // 2
            pairs += [values[: 200 - own], values[own:]]
        bands = near_duplicates._bands(pairs, *near_duplicates.banding(percent))
        assert (bands[::2] == bands[1::2]).any(axis=1).mean() > 0.996
    assert near_duplicates.banding(85) == (18, 7)


def test_long_words_have_one_hash(monkeypatch):
    texts = [" ".join(["ab", "x" * n, "c" * 16, "Y" * 33, "d"]) for n in range(1, 70)]
    texts += ["z" * 64, " " * 40 + "q" * 40, "e" * 16 + " " + "f" * 15 + "  "]
    whole = [shingles.word_hashes(pa.array([t])) for t in texts]
    whole = [h.tolist() for blocks in whole for _, h, _ in blocks]
    monkeypatch.setattr(shingles, "BLOCK", 16)
    for text, hashes in zip(texts, whole, strict=True):
        ((_, found, bounds),) = shingles.word_hashes(pa.array([text]))
        assert found.tolist() == hashes and bounds.tolist() == [0, len(text.split())]


def test_packing_keeps_every_token_once(spark, tokenizer):
    rows = [*ODD, (6, "word " * 9000, "a"), *[(i, "some text " * (i % 97), "a") for i in range(10, 300)]]
    out = packing.pack_documents(_docs(spark, rows), tokenizer).toPandas()
    tokens = TokenIds(tokenizer)
    for doc_id, text, _ in rows:
        ids = np.append(tokens.encode(text), np.uint32(1)).astype("<u4")
        pieces = out[out.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, pieces in out.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 2048


def test_pipeline_packs_in_the_written_order(spark, tmp_path):
    path, first = f"{tmp_path}/docs", 0
    for number, size in enumerate([1, 9, 2, 30, 4]):  # files of one table, the largest in the middle
        rows = [(i, "word " * 2100, "a") for i in range(first, first + size)]
        _docs(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/{number}")
        (file,) = (tmp_path / str(number)).glob("*.parquet")
        (tmp_path / "docs").mkdir(exist_ok=True)
        (tmp_path / "docs" / f"part-{99_997 + number:05d}-x.parquet").write_bytes(file.read_bytes())
        first += size
    packed = corpus_pipeline.packed_sequences(spark, spark.read.parquet(path), "")
    found = packed.where("start = 0").orderBy("sequence_id").collect()
    assert [r.doc_id for r in found] == list(range(first))


def test_token_ids_are_those_of_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    exact, fast = Tokenizer.from_str(tokenizer), TokenIds(tokenizer)
    assert fast.encode("<|endoftext|>").tolist() == [50256]
    for text in ("a  b", "a \n b", " a\t", "x <|endoftext|> y", "<|endoftext|", "don't I'LL 12,5", "é à ß", "漢字 kana", "\x1c \x85"):
        assert exact.encode(text, add_special_tokens=False).ids == fast.encode(text).tolist()


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(1)
    pieces = {b"the", b"there", b"abcd", b"bcde", b"cd", b"aaaa", b"aa", b" the"}
    counter, known = piece_counts.PieceCounter(pieces), pieces | {bytes([b]) for b in range(256)}
    for _ in range(3000):
        word = bytes(rng.choice(b"abcdether ") for _ in range(rng.randrange(12)))
        left, n = word, 0
        while left:
            left = left[max(k for k in range(1, len(left) + 1) if left[:k] in known) :]
            n += 1
        assert counter.count(word) == n


def test_repeated_runs_are_cut_from_later_documents_only(spark):
    run = "\n".join(["word " * 29 + "end", "word " * 29 + "stop", "short tail"])
    rows = [*ODD, (10, f"own\n{run}\nx", "a"), (11, f"mine\n{run}\ny", "a"), (12, "short tail\nz", "a")]
    out = {r.doc_id: r.text for r in repeated_lines.without_repeated_runs(_docs(spark, rows)).collect()}
    assert out == {i: t for i, t, _ in rows} | {11: "mine\ny"}


@pytest.mark.parametrize("weights", [{"a": 0.6, "b": 0.3337, "c": 0.0653, "d": 0.001}, None])
def test_mix_stays_within_a_block_of_the_given_shares(spark, weights):
    sizes = {"a": 60_000, "b": 33_370, "c": 6_530, "d": 100, None: 40}
    docs = _docs(spark, [(i, "x" * (n - 1), s) for i, (s, n) in enumerate(sizes.items())])
    plan = mixing.schedule(docs, weights, block=10).toPandas().sort_values("slot")
    assert plan.slot.tolist() == list(range(sum(sizes.values()) // 10))
    share = weights or {s: n**0.5 / sum(m**0.5 for m in sizes.values()) for s, n in sizes.items()}
    last = plan.groupby("source", dropna=False).slot.max()
    whole = plan[plan.slot < (last.min() if weights is None else last.drop(np.nan).min())]
    for source in share:
        own = whole.source.isna() if source is None else whole.source == source
        assert (own.cumsum() - (whole.slot + 1) * share[source]).abs().max() < 1
    if weights:  # a source without a weight comes last
        assert plan.source.isna().tolist() == [False] * 10_000 + [True] * 4


def test_mixed_order_keeps_all(spark):
    rows = [*ODD, *[(i, "text " * 20, "big" if i % 3 else f"s{i % 7}") for i in range(10, 400)]]
    docs = _docs(spark, rows)
    mixed = mixing.in_mixed_order(docs, block=500)
    assert mixed.columns == docs.columns and sorted(r.doc_id for r in mixed.collect()) == sorted(r[0] for r in rows)


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (9, "u", long)]
    out = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(tuple(r)[:5] for r in out if r.refers_to is None) + sorted(tuple(r) for r in out if r.refers_to) == [
        (i, len(b), hashlib.sha1(b).hexdigest(), kind, ref)
        for i, b, kind, ref in [
            (3, b"", "response", None), (4, b"small", "response", None), (5, b"small", "response", None),
            (9, long.encode(), "response", None), (1, long.encode(), "revisit", 9), (2, long.encode(), "revisit", 9),
        ]
    ]


def test_archive_index_finds_single_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/plain")
    warc.normalise_archives(spark, f"{tmp_path}/plain", f"{tmp_path}/out")
    files = spark.read.format("binaryFile").load(f"{tmp_path}/out/archives").select("archive", "content")
    content = {str(r.archive): bytes(r.content) for r in files.collect()}
    index = spark.read.parquet(f"{tmp_path}/out/index").collect()
    assert len(index) == 20
    for r in index:
        member = gzip.decompress(content[r.archive][r.offset : r.offset + r.length])
        assert [f["warc-record-id"] for f, _, _ in warc.read_records(io.BytesIO(member))] == [r.record_id]


def _vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 16))
    x[200:260] = x[0] + rng.normal(size=(60, 16)) * 0.02
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return x, spark.createDataFrame([*rows, *[(1000 + i, v) for i, v in enumerate(odd)]], "vec_id long, embedding array<double>")


def test_top_scores_equal_brute_force(spark):
    x, vectors = _vectors(spark)
    whole = np.floor(64 * np.vstack([x, np.zeros(16)])).astype(int)
    ids = np.append(np.arange(400), 1002)
    found = top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    want = set()
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        want |= {(query, n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(order)}
    assert {tuple(r) for r in found} == want


def test_near_vectors_equal_brute_force(spark):
    x, vectors = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in near_vectors.near_vectors(vectors).collect()}
    assert len(found) == 406 and [found[i].n_links for i in range(400)] == links.tolist()
    assert all(found[i].component_id == 0 for i in range(200, 260)) and all(found[i].n_links == 0 for i in range(1000, 1006))


def test_lists_grow_in_number_with_the_vectors(spark, monkeypatch):
    x, vectors = _vectors(spark)
    asked, fit = [], near_vectors.fit
    monkeypatch.setattr(near_vectors, "PER_LIST", 50)
    monkeypatch.setattr(near_vectors, "fit", lambda x, lists: asked.append(lists) or fit(x, lists))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for n in (100, 400):
        found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(vectors.where(F.col("vec_id") < n)).collect()}
        assert [found[i] for i in range(n)] == ((unit[:n] @ unit[:n].T >= 0.9).sum(axis=1) - 1).tolist()
    assert asked == [2, 8]


def test_rows_that_repeat_a_vector_count_once(spark):
    _, vectors = _vectors(spark)
    other = spark.createDataFrame([(20, [1e6] * 16)], vectors.schema)
    more = vectors.unionByName(vectors.where("vec_id < 220")).unionByName(other)
    is_query = F.col("vec_id") % 20 == 0
    assert set(top_scores.top_scores(more, is_query).collect()) == set(top_scores.top_scores(vectors, is_query).collect())
    once, found = near_vectors.near_vectors(vectors).collect(), near_vectors.near_vectors(more).collect()
    assert set(found) == set(once) and len(found) == len(once) + 221


def test_links_count_once_for_both_vectors():
    x = np.random.default_rng(6).normal(size=(64, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes, one = near_vectors.fit(x), x[:1]
    number = codes.nearest_lists(one, 1)[:, 0]
    coded = codes.encode(one, number)
    asked = pd.DataFrame({"id": [7], "x": list(one), "copies": [2], "home": [90]})
    for visited, links in (([number[0], 91], {7: 3, 8: 2}), ([number[0], 90], {7: 3, 8: 0})):
        held = pd.DataFrame({"id": [8], "x": list(one), "copies": [3], "codes": list(coded), "lists": [np.array(visited)]})
        held["lost"] = codes.lost(one, number, coded)
        found = near_vectors._compare(codes, 0.9)((int(number[0]), 0, 0), asked, held)
        assert dict(zip(found.id, found.n, strict=True)) == links


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"xx": ["thra", "ondel", "wist", "grum"], "yy": ["ñoca", "éla", "puri", "zont"]}
    made = [(i, " ".join(rng.choices(words[k], k=30)), k) for i, k in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = language.detect_languages(docs, language.learn_languages(docs.where("doc_id < 60"))).collect()
    assert all(r.lang_pred == made[r.doc_id][2] for r in found)
    odd = language.detect_languages(_docs(spark, ODD), language.learn_languages(docs)).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and len(odd) == len(ODD)


def test_short_texts_have_a_language_and_stay(spark):
    made = [(i, ["a. thra de. wist", "o. puri el. zont"][i % 2] * 9, ["yy", "xx"][i % 2]) for i in range(40)]
    rows = [*made, (50, "De.", None), (51, "A", None), (52, "Qj", None), (53, "漢字" * 30, None), (54, "12.", None), (55, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.detect_languages(docs, language.learn_languages(docs)).collect()}
    assert [found[i].lang_pred for i in range(50, 56)] == ["yy", "yy", "xx", "xx", "und", "und"]
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(40), 50, 51, 52}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()} == {*range(40), 50, 51, 52, 53}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    made = [
        (i, " ".join(rng.choices(["lorem", "ipsum", "dolor", "amet", "sed"], k=60) + ["vilething"] * (i % 4 == 0)), int(i % 4 == 0))
        for i in range(400)
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 200"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert np.mean([r.predicted == made[r.doc_id][2] for r in found]) > 0.95
    assert len(toxicity.score_toxicity(_docs(spark, ODD), toxicity.learn_toxicity(docs, docs.limit(0))).collect()) == len(ODD)


def test_empty_tables(spark, tokenizer):
    docs = _docs(spark, ODD).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    languages = language.learn_languages(docs.withColumn("lang", F.lit("xx")))
    for result in (
        near_duplicates.near_duplicates(docs),
        packing.pack_documents(docs, tokenizer),
        repeated_lines.without_repeated_runs(docs),
        mixing.in_mixed_order(docs),
        language.detect_languages(docs, languages),
        piece_counts.count_pieces(docs, []),
        top_scores.top_scores(vectors, F.lit(True)),
        near_vectors.near_vectors(vectors),
        warc.archived(pages),
    ):
        assert result.count() == 0
