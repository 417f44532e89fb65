"""Corpus operations against plain counts on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortmatch.llm import (decontaminate, jaccard_join, line_dedup, lines, packing, quality_classifier,
                             quality_rules, repeats, secret_scan, sharding, token_files)
from cohortmatch.llm.huffman import HuffmanCode, code_lengths
from cohortmatch.llm.tokens import TextEncoder

DOCS = "doc_id bigint, text string, lang string, slot string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    return {1: base, 2: near, 3: base, 4: None, 5: "", 6: "one two", 7: "One  two", 8: prose(2, 3000),
            9: f"{prose(3, 40)}\n{' '.join(words[:50])}\n{prose(4, 40)}", 10: "\n\n \t\n", 11: "é x " * 70}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, None, "clash") for k, t in texts.items()], DOCS)


def test_encoder_equals_library(tokenizer, texts):
    odd = [t or "" for t in texts.values()] + [
        "a  b", "x \n y", " \n\n  z\t q r\x1c,k", "it's 'stand \n\n ok", "\0a b", "a,\x1cb", "\r\na", "a, b. c",
        "end.", "<|endoftext|> x", "a.b, c,", "x, \n"]
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(odd, add_special_tokens=False)]
    assert list(TextEncoder(tokenizer).encode(pa.array(odd))) == want
    assert list(TextEncoder(tokenizer, keep=1).encode(pa.array(odd))) == want


def test_encoder_gives_the_library_many_words_at_once(tokenizer, monkeypatch):
    encode, given = TextEncoder._ids, []
    monkeypatch.setattr(TextEncoder, "_ids", lambda self, texts, *more: given.extend(texts) or encode(self, texts, *more))
    text = prose(5, 3000)
    list(TextEncoder(tokenizer).encode(pa.array([text])))
    assert 0 < len(given) < len(set(text.split())) / 20


@pytest.mark.parametrize("kinds", [1, 2, 300])
def test_huffman_round_trip(kinds):
    ids = np.random.default_rng(kinds).zipf(1.3, 5000).clip(max=kinds).astype(np.uint32)
    found, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts, 9)
    assert lengths.max() <= 9 and (0.5 ** lengths).sum() <= 1
    code = HuffmanCode(found.astype(np.int64), lengths)
    data, marks = code.write(ids)
    assert (code.read(data, marks).reshape(-1)[:len(ids)] == ids).all()


def test_token_files_round_trip(spark, docs, texts, tokenizer, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), tokenizer, end_id=2, block_ids=100)
    library, start = Tokenizer.from_file(tokenizer), 0
    for row in token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


def test_packing_places_every_id_once(docs, texts, tokenizer):
    packed = packing.pack_documents(docs, tokenizer, size=64).cache()
    library = Tokenizer.from_file(tokenizer)
    rows = packed.orderBy("doc_id", "start").collect()
    for key, text in texts.items():
        ids = [i for r in rows if r["doc_id"] == key for i in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in packing.join_sequences(packed).collect():
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence["sequence_id"])
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sequence["length"] * 4 == len(sequence["ids"]) <= 256


def test_secrets_and_incremental_ledger(spark):
    # credentials made up for the test
    texts = {1: 'Password = "abcdefgh1" token=api_key: abcdefghij', 2: "AKIA" + "B" * 12 + " AKIAB", 3: "0a" * 16,
             4: None, 5: "é secret:longenough"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rules = secret_scan.BASE_RULES
    first = secret_scan.scan_unseen(docs.where("doc_id < 4"), rules)
    second = secret_scan.scan_unseen(docs, rules, first)
    assert (first.count(), second.count()) == (3, 2)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]]
             for r in secret_scan.findings(docs, rules, first.union(second)).collect()}
    assert found == {1: [("assign", 0, 21)], 2: [("access", 0, 16)], 3: [("hex", 0, 32)], 4: [],
                     5: [("assign", 2, 19)]}
    changed = [secret_scan.Rule("hex", "[0-9a-f]{8,}", version=2)]
    assert secret_scan.scan_unseen(docs, changed, first.union(second)).count() == 5


def test_benchmark_passages(spark, docs, texts):
    item = " ".join(texts[1].split()[20:32]).upper().replace(" ", "--")
    bench = spark.createDataFrame([(7, item), (8, "one, TWO"), (9, None), (10, "...")], "item_id bigint, text string")
    rows = {r["doc_id"]: r for r in decontaminate.find_contamination(docs, bench).collect()}
    assert {k: r["items"] for k, r in rows.items() if r["n_items"]} == {
        1: "7", 2: "7", 3: "7", 6: "8", 7: "8", 9: "7"}
    span = rows[1]["spans"][0]
    assert texts[1][span["start"]:span["stop"]] == " ".join(texts[1].split()[20:32])
    kept = decontaminate.clean_documents(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {4, 5, 8, 10, 11}


def test_similar_documents(docs):
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 11}
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, docs, texts):
    other = spark.createDataFrame([(1, prose(10, 50), None, "")], DOCS)
    twice = docs.union(docs).union(docs.where("doc_id = 2").withColumn("doc_id", F.lit(1).cast("bigint"))).union(other)
    got = sorted((r["doc_id"], r["text"] or "") for r in jaccard_join.one_of_each(twice).collect())
    assert [k for k, _ in got] == [1, 1, 4, 5, 6, 8, 9, 10, 11]
    assert prose(10, 50) in (got[0][1], got[1][1])


def test_repeated_strings(docs, texts):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(t[i:i + 60] for t in raw.values() for i in range(len(t) - 59))
    for row in repeats.cut_repeats(docs, length=60).collect():
        text = raw[row["doc_id"]]
        gone = {j for i in range(len(text) - 59) if seen[text[i:i + 60]] > 1 for j in range(i, i + 60)}
        assert row["kept"] == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_unique_suffixes_are_sorted_once(monkeypatch):
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda x, **how: sizes.append(len(x)) or argsort(x, **how))
    one, shared, other = (np.random.default_rng(i).integers(1, 128, n, np.uint8).tobytes()
                          for i, n in enumerate([9000, 250, 9000]))
    texts = [one + shared, shared + other]
    twice = repeats.repeated_starts(texts, np.zeros(2, bool), 200)
    assert np.flatnonzero(twice).tolist() == [*range(9000, 9051), *range(9251, 9302)]
    assert sum(sizes) < 2 * sum(map(len, texts))


def test_quality_counts(docs, texts):
    for row in quality_rules.rate_documents(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {i + j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(again))
        assert not (row["kept"] and row["base_failed"])


def test_rare_languages_have_no_distance(spark):
    # invented words in two scripts
    other = prose(9, 120).translate(str.maketrans("abcdefgh", "абвгдежз"))
    rows = [(i, prose(i, 3000), "xx", "") for i in range(8)] + [(8, other, "yy", ""), (9, other, None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in quality_rules.rate_documents(docs).collect()}
    assert all(r["kept"] for r in got.values())
    assert got[0]["kind_distance"] is not None and got[8]["kind_distance"] is got[9]["word_distance"] is None
    assert quality_rules.good_documents(docs).count() == 10


def test_one_long_document_hides_no_common_words(spark):
    rows = [(0, "zz " * 60_000, "xx", ""), (1, "aa bb " * 20, "xx", "")]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    _, words, _ = quality_rules.language_references(docs)["xx"]
    assert words == [b"zz", b"aa", b"bb"]


def test_lines_stay_once(spark):
    line = prose(5, 40)
    edited = line[:-1] + ("a" if line[-1] != "a" else "b")
    docs = spark.createDataFrame([(1, f"{line}\nshort"), (2, f"short\n{line.upper()}!\n{prose(6, 30)}"), (3, None),
                                  (4, edited)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1] == f"{line}\nshort" and got[2] == prose(6, 30) and got[3] is None


def test_short_lines_stay_once_and_blank_ones_always(spark):
    docs = spark.createDataFrame([(1, "Read more\n\n---\n***\nHome"), (2, "\nread more\n \n---\nhome page\n\nHome")],
                                 "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: "Read more\n\n---\n***\nHome", 2: "\n \nhome page\n"}


def test_lines_with_other_numbers_stay(spark):
    docs = spark.createDataFrame([(1, "Total 1234 5678 9012\nTotal 4321 8765 2109"), (2, "total: 1234 5678 9012"),
                                  (3, "1 22 333 4444 5555 666 77 8 99"), (4, "9 11 888 3333 2222 111 66 5 44")],
                                 "doc_id bigint, text string")
    gone = line_dedup.repeated_lines(docs).collect()
    assert [(r["doc_id"], r["place"]) for r in gone] == [(2, 0)]


def test_long_lines_have_the_same_edit_share(spark):
    words = prose(7, 2000).split()
    edited = " ".join("xyz" if i % 25 == 3 else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, edited), (3, prose(8, 2000))],
                                 "doc_id bigint, text string")
    assert [r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()] == [2]


def test_lines_with_a_changed_word_meet(spark):
    rows = []
    for i in range(200):
        words = prose(100 + i, 10 + i % 10).split()
        at = i % len(words)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:at] + ["xyz"] + words[at + 1:]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    pairs = spark.createDataFrame([(b[0], a[1], b[1]) for a, b in zip(rows[::2], rows[1::2])],
                                  "doc_id bigint, x string, y string")
    alike = pairs.where("levenshtein(x, y) <= floor(greatest(length(x), length(y)) * 0.1)")
    want = {r["doc_id"] for r in alike.collect()}
    got = {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()}
    assert len(want) > 100 and got == want


def test_lines_meet_in_any_range_of_keys(spark, monkeypatch):
    words = [prose(i, 12).split() for i in range(40)]
    docs = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(words)]
        + [(100 + i, " ".join([*w[:i % 12], "xyz", *w[i % 12 + 1:]])) for i, w in enumerate(words)], "doc_id long, text string")
    whole = sorted(line_dedup.repeated_lines(docs).collect())
    monkeypatch.setattr(line_dedup, "RANGE_KEYS", 50)
    assert len(whole) > 20 and sorted(line_dedup.repeated_lines(docs).collect()) == whole


def test_shared_keys_are_found_in_packed_parts(spark):
    rng = random.Random(3)
    told = [(i % 150, 40, rng.sample(range(-400, 400), 5), [0, 7, 9, 20, 31]) for i in range(150)]
    told += told[:60] + [(999, 3, [], [])]  # copies of lines, and a line without keys
    owners = {}
    for line, size, keys, spots in told:
        for key, spot in zip(keys, spots):
            owners.setdefault(key, set()).add((key, line, size, spot))
    frame = spark.createDataFrame(told, "id long, size int, keys array<long>, spots array<int>").repartition(3)
    met = [tuple(r) for i in range(2) for r in line_dedup.lines_that_meet(frame, i, 2, 7).collect()]
    assert sorted(met) == sorted(row for rows in owners.values() if len(rows) > 1 for row in rows)


def test_line_dedup_takes_any_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "One line\none line", 5, 6, 7)],
                                 "doc_id bigint, text string, _gone int, places int, lines_removed int")
    assert [tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()] == [(1, "One line", 5, 6, 1)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_edit_bounds_hold(spark):
    draw = random.Random(3)
    pairs = []
    for _ in range(400):
        x = "".join(draw.choice("abcdé ") for _ in range(draw.randint(0, 80)))
        y = list(x)
        for _ in range(draw.randint(0, 8)):
            at = draw.randint(0, len(y))
            y[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "zz"])
        pairs.append((x, "".join(y)))
    rows = spark.createDataFrame(pairs, "x string, y string").selectExpr("x", "y", "levenshtein(x, y) d").collect()
    least = lines.fewest_edits([r["x"] for r in rows], [r["y"] for r in rows])
    for r, few in zip(rows, least):
        assert few <= r["d"] <= lines.enough_edits(r["x"], r["y"], 1000)


def test_shards_grow_without_moves(spark):
    keys = spark.range(4000).withColumn("text", F.lit("x"))
    both = keys.select(sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"),
                       sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b"))
    assert both.where("a <> b and b <> 3").count() == 0
    assert 1800 < both.where("a = 2").count() < 2200
    stored = sharding.write_shards(keys, [1, 1], id_col="id", piece_bytes=500).collect()
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in stored if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(0)
    rows = [(i, prose(i, 30) + (" nasty" if i % 4 == 0 else ""), rng.choice("ab"), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, _, _, bad in rows if i < 300],
                                   "doc_id bigint, quality int, toxic int")
    got = quality_classifier.rate_sites(docs, labels, F.col("source"), F.lit(None)).where("doc_id >= 300").collect()
    assert sum(r["kept"] == (r["doc_id"] % 4 != 0) for r in got) >= 95
