"""Pieces, clusters and ranked search against plain versions on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cohortmatch.llm import centroids, ranked_search, sentence_pieces

ODD_TEXTS = [None, "", " ", "   ", "a", "  two  blanks ", "▁mark ▁▁ b▁c", "\n\n x\t\r\n y", "é　ﬁ Ａ\0", "<s> </s>",
             "word " * 3000, "x" * 5000, "word " * 3000, "日本語 テキスト 🙂", "a\xa0b"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_library(spark, model):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, ids string")
    encoded = sentence_pieces.encode_pieces(docs, model)
    library = SentencePieceProcessor(model_file=model)
    rows = {r["doc_id"]: r for r in sentence_pieces.decode_pieces(encoded, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "")
        assert rows[i]["ids"] == ids and rows[i]["text"] == library.decode(ids)
    assert sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs.limit(0), model), model).count() == 0


def test_piece_table_starts_afresh_and_can_be_left_out(model):
    texts = [t or "" for t in ODD_TEXTS]
    usual, small, whole = (sentence_pieces.PieceEncoder(model, keep) for keep in (10 ** 6, 1, 1))
    whole.apart = False
    assert usual.apart and usual.encode(texts) == small.encode(texts) == whole.encode(texts)
    assert usual.table and not small.table and not whole.table


def plain_clusters(rows, k, rounds, dims):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centres = [kept[i] for i in first]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = {i: near(v)[1] for i, v in kept.items()}
        for n in set(own.values()):
            group = [kept[i] for i in kept if own[i] == n]
            centres[n] = [sum(x) // len(group) for x in zip(*group)]
    return {i: near(v)[::-1] for i, v in kept.items()}, centres


@pytest.mark.parametrize("n", [0, 1, 5, 400])
def test_clusters_equal_plain_version(spark, n):
    rng = random.Random(n)
    spots = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(spots)]) for i in range(n)]
    rows += [(n + i, list(v)) for i, (_, v) in enumerate(rows[:20])]  # equal vectors
    rows += [(900, None), (901, [1.0] * 7), (902, [None] + [1.0] * 7), (903, [math.nan] * 8), (904, [math.inf] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    clusters, centres = centroids.cluster_vectors(vectors, k=6, dims=8, leading=3)
    want, want_centres = plain_clusters(rows, 6, 3, 8)
    assert {r[0]: (r[1], r[2]) for r in clusters.collect()} == want
    assert centres.tolist() == want_centres
    report = centroids.cluster_report(clusters, centres).collect()
    assert len(report) == len(want)
    for row in report:
        assert row["inertia"] == sum(d for _, d in want.values())
        assert row["cluster_inertia"] == sum(d for c, d in want.values() if c == row["cluster"])
        listed = ",".join(map(str, want_centres[row["cluster"]]))
        assert row["centroid_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_huge_components_stay_within_bounds(spark):
    vectors = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0])], "vec_id bigint, embedding array<double>")
    clusters, _ = centroids.cluster_vectors(vectors, k=1, dims=2, leading=1, rounds=0)
    assert sorted(r["distance"] for r in clusters.collect()) == [0, (2 * centroids.LARGEST) ** 2]


def plain_ranks(docs, items, k):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    own = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    holders = Counter(w for _, c in own for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in own:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text) if w in c)
            scored += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_plain_version(spark):
    rng = random.Random(3)
    words = ["the", "Of", "é", "x1"] + ["".join(rng.choices("abcde", k=3)) for _ in range(150)]

    def text(n):
        return " ".join(rng.choices(words, weights=[30, 20, 5, 5] + [1] * 150, k=n))

    docs = [(i, text(rng.choice([0, 3, 40, 40, 300]))) for i in range(400)] + [(400, None), (401, "... --")]
    docs += [(500 + i, t) for i, t in docs[:60]]  # equal texts give equal scores
    items = [(1, text(5)), (2, text(12)), (3, text(200)), (4, "THE the of"), (5, None), (6, "zzzz"), (None, text(4))]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, score string").repartition(5)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    want = plain_ranks(docs, items, 20)
    assert len(want) > 80
    for options in ({}, {"block_docs": 50, "part_bytes": 100}):
        got = ranked_search.search(table, queries, **options)
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert ranked_search.search(table.limit(0), queries).count() == 0
    assert ranked_search.search(table, queries.limit(0)).count() == 0


def test_lower_bounds_rule_out_no_nearest_centroid():
    rng = np.random.default_rng(5)
    points = rng.integers(-40, 40, (3000, 16))
    centres = rng.integers(-40, 40, (12, 16))
    axes = np.linalg.qr(rng.normal(size=(16, 16)))[0][:, :5]
    best, distance = centroids.nearest(points, *centroids.rotated(points, axes), centres, axes)
    full = ((points[:, None] - centres) ** 2).sum(2)
    assert (best == full.argmin(1)).all() and (distance == full.min(1)).all()
