"""Vector searches and phrases against brute force, on small rows made up here that include nulls, ties and repeats."""

import random
import re
from collections import Counter
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from durableframe.llm import nearest, negatives, phrases, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string, codes string"
ODD = [(7000, None, 1), (7001, [1.0, None], 1), (7002, [nan, 1.0], 1), (7003, [inf, 1.0], 1), (None, [1.0], 1), (7050, [], 2),
       (7100, [0.0] * 20, 2), (7101, [0.5], 2), (7102, [0.5], None), (7150, [-3.0] * 20, 3), (7151, [-3.0] * 20, 3)]


def made_up(n, dims=20):
    """Vectors in clusters, some equal, of different lengths."""
    r = np.random.default_rng(n)
    centres = r.normal(size=(6, dims))
    rows = [(i, (centres[i % 6] * r.uniform(0.2, 2) + r.normal(size=dims) * 0.4).astype("f4").tolist(), i % 4) for i in range(n)]
    return [*rows, *((n + i, rows[i][1], (i + 1) % 4) for i in range(0, n, 9)), rows[3], *ODD]


def usable(rows, labelled):
    """Id to whole numbers and label, as the searches see them."""
    out = {}
    for i, v, label in rows:
        if i is not None and v is not None and None not in v and np.isfinite(v).all() and (label is not None or not labelled):
            out[i] = [floor(256 * x) for x in v] + [0] * (20 - len(v)), label
    return out


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=[8192, 40])
def tables(request, spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", request.param)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", request.param)
    return lambda rows: spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


def test_top_k_matches_brute_force(tables):
    rows = made_up(300)
    own = usable(rows, False)
    want = {(q, rank, i, s) for q, (a, _) in own.items() if q % 50 == 0 for rank, (s, i) in enumerate(
        sorted(((product(a, b), i) for i, (b, _) in own.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert Counter(map(tuple, nearest.exact_top_k(tables(rows), F.col("vec_id") % 50 == 0).collect())) == Counter(want)
    few = nearest.exact_top_k(tables(rows[:3]), F.col("vec_id") == 0)
    assert [r.rank for r in few.collect()] == [1, 2]
    assert nearest.exact_top_k(tables([]), F.col("vec_id") == 0).count() == 0


def test_large_components_keep_exact_scores(tables):
    rows = [(0, [300001.0, 7.0], 0), (1, [300001.0, 3.0], 0), (2, [1e30, 0.0], 0)]
    got = {r.vec_id: r.score for r in nearest.exact_top_k(tables(rows), F.col("vec_id") == 0, scale=1).collect()}
    assert got == {1: 300001**2 + 21, 2: 300001 * vectors.LIMIT}


def test_hard_negatives_match_brute_force(tables):
    rows = made_up(300)
    own, want = usable(rows, True), []
    for q, (a, label) in own.items():
        if q % 50 == 0:
            scores = sorted(((product(a, b), i, x) for i, (b, x) in own.items() if i != q), key=lambda x: (-x[0], x[1]))
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                fits = [(i, s) for s, i, x in scores if x != label and 50 * p <= 100 * s <= 95 * p]
                want += [(q, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    assert len(want) > 50
    assert Counter(map(tuple, negatives.mine_hard_negatives(tables(rows), F.col("vec_id") % 50 == 0).collect())) == Counter(want)
    assert negatives.mine_hard_negatives(tables(ODD), F.col("vec_id") == 7000).count() == 0
    assert negatives.mine_hard_negatives(tables([]), F.col("vec_id") == 0).count() == 0


def test_buckets_find_the_best_rows_of_each_window(monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", 30)
    r = np.random.default_rng(1)
    codes = np.floor(r.normal(size=(400, 8)) * 90 * r.uniform(0.1, 3, (400, 1)))
    ids, labels = r.permutation(400), r.integers(0, 3, 400)
    buckets = negatives.make_buckets(ids, labels, codes)
    assert len(buckets) == 14
    for at in range(40):
        windows = [(-2**63, 2**63 - 1), (20_000, 60_000), (5_000, 5_500), (10**9, 10**10)]
        found = negatives.best_in_windows(buckets, ids[at], labels[at], codes[at], False, windows, 4)
        scores = codes @ codes[at]
        for (low, high), got in zip(windows, found):
            fits = np.flatnonzero((labels != labels[at]) & (scores >= low) & (scores <= high))
            want = fits[np.lexsort((ids[fits], -scores[fits]))][:4]
            assert got[0].tolist() == ids[want].tolist() and got[1].tolist() == scores[want].tolist()


def plain_phrases(rows, least, limit):
    out = []
    for lang in {x or "und" for _, x in rows}:
        counts, n = Counter(), 0
        for text, own in rows:
            if (own or "und") == lang:
                for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                    words = re.findall("[^ \t]+", piece)
                    n += len(words)
                    counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        often = {p: a for p, a in counts.items() if a >= least}
        best = []
        for p, a in often.items():
            if len(p) > 1 and not any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                                      for q, b in often.items()):
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], n, score))
        best.sort(key=lambda x: (-x[6], -x[2], x[1].encode()))
        out += [(lang, rank, *x[1:]) for rank, x in enumerate(best[:limit], 1)]
    return Counter(out)


def test_tiles_count_every_pair(monkeypatch):
    monkeypatch.setattr(phrases, "SIDE", 16)
    symbols = (np.random.default_rng(2).exponential(12, 5000).astype("i4") - 1)
    codes, counts = phrases.count_pairs(phrases.pairs(symbols))
    want = Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if min(a, b) >= 0)
    assert {(c >> 32, c & 0xFFFFFFFF): n for c, n in zip(codes.tolist(), counts.tolist())} == want


def test_phrases_match_brute_force(docs):
    r = random.Random(3)
    words = ["the", "The", "of", "ÉTÉ", "été", "x\x1fy", "c", "d", "New York city hall", "a a a"]
    text = lambda: "".join(r.choice(words) + r.choice([" ", " ", "\t", "  ", ", ", ".", "\n", "\x0b", "?!"]) for _ in range(60))
    rows = [(text(), r.choice(["en", "de", None])) for _ in range(60)] + [(None, "en"), ("", "fr"), (" \n", None), ("one", "es")]
    table = docs([(i, t) for i, (t, _) in enumerate(rows)]).drop("lang")
    langs = table.sparkSession.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)], "doc_id long, lang string")
    got = phrases.collocations(table.join(langs, "doc_id").repartition(5), min_count=12, limit=25)
    assert Counter(map(tuple, got.collect())) == plain_phrases(rows, 12, 25)
    assert phrases.collocations(docs([])).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r, n = 10**12 - 3, 10**12 + 7, 10**13 - 1, 9 * 10**14 + 1
    found = spark.createDataFrame([(1, "en", ["a", "b"], [l], [r], a)], "id int, lang string, words array<string>, heads array<long>, tails array<long>, n long")
    got = phrases._best(found, spark.createDataFrame([("en", n)], "lang string, n long"), 5).first()
    assert got.score == 1000 * a * n // (l * r)
