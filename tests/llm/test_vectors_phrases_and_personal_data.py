"""Whitened vectors, collocations and personal data against plain versions. All
texts, vectors, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewpay.llm import collocations, personal_data, queries, whitening


def _with_clashes(df):
    """``df`` with columns named like those that the operators make."""
    names = ("x", "n", "a", "k", "score", "rank", "spans", "phrase", "place", "whitened")
    return df.withColumns({name: F.lit(7) for name in names})


@pytest.mark.parametrize("matrix", [np.eye(5), np.zeros((5, 5)), np.diag([3.0, 3, 1, 1, 0]), np.ones((6, 6)), np.ones((1, 1))])
def test_eigenpairs_of_plain_matrices(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_eigenpairs_equal_those_of_numpy():
    random_rows = np.random.default_rng(2).standard_normal((40, 50))
    matrix = random_rows @ random_rows.T
    values, vectors = whitening.leading_eigenpairs(matrix, 6)
    expected, axes = np.linalg.eigh(matrix)
    assert values == pytest.approx(expected[::-1][:6], rel=1e-13)
    assert np.abs((vectors * axes[:, ::-1][:, :6]).sum(0)) == pytest.approx(np.ones(6), abs=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    made = np.random.default_rng(3).standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(made)]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    copies = [(1000 + i, rows[7][1]) for i in range(200)] + [rows[3], (None, rows[4][1])]
    vectors = spark.createDataFrame(rows + odd + copies, "vec_id long, embedding array<float>")
    found = whitening.whitened_vectors(_with_clashes(vectors)).toPandas()
    assert Counter(found.vec_id.dropna()) == Counter({i: 4 for i, _ in rows + copies if i is not None}) + Counter({3: 4})

    whole = np.floor(np.asarray(made, np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component, own in found.dropna().query("vec_id < 300").groupby("component"):
        own = own.drop_duplicates("vec_id").sort_values("vec_id")
        expected = (whole - total / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected[0] * own.whitened.iloc[0])
        assert own.whitened.to_numpy() * sign == pytest.approx(expected, abs=1e-9)
        assert own.explained.iloc[0] == pytest.approx(values[component - 1] / np.trace(np.cov(fit.T.astype(float), bias=True)))
        assert list(own.deviation) == [sum((n * int(c) - int(t)) ** 2 for c, t in zip(x, total)) for x in whole]


def test_vectors_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_vectors(spark.createDataFrame([], schema)).collect() == []
    same = whitening.whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in same] == [
        (i, c, 1, 0, 0.0) for i in (1, 2) for c in (1, 2)
    ]


def _plain_collocations(rows, least, contained, most):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if all(100 * b < contained * a for b in around):
                cuts = [(count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("block", [collocations.BLOCK, 700])
def test_collocations_equal_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "BLOCK", block)
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "a", "b", "é", "c d", "x", "yy", "日本"] + [f"w{i}" for i in range(30)]
    ends = [" ", "  ", "\t", ", ", ". ", " ", "\n", " "]
    rows = [
        (
            rng.choice(["en", "de", None]),
            "".join(rng.choice(vocabulary[: rng.choice([5, 10, 40])]) + rng.choice(ends) for _ in range(rng.randrange(150))),
        )
        for _ in range(150)
    ]
    rows += [(None, None), ("en", ""), ("en", "a"), ("xx", " . ,"), *rows[:20], ("de", "of the " * 3000)]
    found = collocations.collocations(_with_clashes(spark.createDataFrame(rows, "lang string, text string")), 5, 80, 60)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(rows, 5, 80, 60)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def _plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            checked = sum(d if i % 2 == 0 else (2 * d) % 10 + (2 * d) // 10 for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and checked % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_anchors_find_what_plain_patterns_find():
    rng, seen = random.Random(1), Counter()
    for _ in range(20_000):
        letters = rng.choice(["12 -", "1.25@a", "+1 ().-9", "@a.-b9+ é", "0123456789 -", "1.2.3 x😀@."])
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        found = [span for span in personal_data.personal_spans(text) if span[0] in personal_data.PLAIN]
        assert found == _plain_spans(text), text
        seen.update(kind for kind, *_ in found)
    assert min(seen[kind] for kind in personal_data.PLAIN) > 50


def test_anchors_find_logins_and_accounts():
    text = "See https://jo:pw1@host.example/x, IBAN: DE89 3704 0044 0532 0130 00; account DE88370400440532013000 http://a:80/"
    assert [(kind, text[start:end]) for kind, start, end in personal_data.personal_spans(text)] == [
        ("email", "pw1@host.example"),
        ("login", "jo:pw1"),
        ("account", "DE89 3704 0044 0532 0130 00"),
    ]


def test_long_texts_take_time_in_proportion():
    long = "a" * 1_000_000
    assert personal_data.personal_spans(f"{long}@b.c") == [("email", 0, 1_000_004)]
    assert personal_data.personal_spans("1" * 1_000_000 + "+1 " + "(" * 1_000_000 + "0" * 9_999 + "1.2.3.4") == [
        ("ip", 2_000_003, 2_010_009)
    ]


def test_digest_of_personal_data(spark, tmp_path):
    texts = [(1, "😀 ann@mail.example or +1 (555) 010-9999"), (2, None), (3, ""), (3, ""), (4, "IBAN DE89370400440532013000")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, queries.personal_data_spans(spark, str(tmp_path)).collect()))
    none = hashlib.sha256(b"").hexdigest()
    both = "email:2:18,phone:22:39"
    assert found == [
        (1, 1, 0, 0, 1, hashlib.sha256(both.encode()).hexdigest(), both),
        (2, 0, 0, 0, 0, none, ""),
        (3, 0, 0, 0, 0, none, ""),
        (3, 0, 0, 0, 0, none, ""),
        (4, 0, 0, 0, 0, none, "account:5:27"),
    ]
