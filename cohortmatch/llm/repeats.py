"""Long strings that repeat anywhere in a corpus, byte for byte.

A string of ``length`` bytes repeats only where the smallest hash of its short
substrings does.  Stretches of text under one such smallest hash, their key, are
therefore enough: only stretches whose key occurs again can hold a repeat, and equal
strings always meet under the same key.

The distinct stretches of a bounded range of keys are sorted into a suffix array by
their first ``length`` bytes, twice as many in each step.  A suffix that shares its
first bytes with no other one can't start a repeat and leaves the array at once, so
later steps sort little but the repeats themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.llm.staging import id_and_text, stage
from cohortmatch.llm.words import BYTE, mix, powers, slices, text_bytes

#: Bytes of the short substrings whose hashes give the keys.
SEED = 32
PLACE = np.uint64((1 << 24) - 1)


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, size, hash) of the stretches that together hold every string of ``length``."""
    n = len(text) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 4
    power, inverse = powers(len(text) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        BYTE[np.frombuffer(text, np.uint8)] * power[:-1], dtype=np.uint64)])
    least = mix((total[SEED:] - total[:-SEED]) * inverse[:len(text) - SEED + 1])
    # the place in the low bits: each occurrence of a key gets a stretch of its own
    least = (least & ~PLACE) | (np.arange(len(least), dtype=np.uint64) & PLACE)
    width, span = 1, length - SEED + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    stop = np.append(start[1:], n) - 1 + length
    return least[start] & ~PLACE, start, stop - start, mix((total[stop] - total[start]) * inverse[start]
                                                  + (stop - start).astype(np.uint64))


def repeated_starts(texts: list[bytes], copied: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on occur twice in ``texts``.

    Places count through all texts, with one more after each text.  ``copied`` tells
    which texts stand for several equal ones.
    """
    size = np.array([len(t) for t in texts])
    ends = np.cumsum(size + 1) - 1
    room = np.repeat(ends, size + 1) - np.arange(ends[-1] + 1)  # bytes from each place to the end of its text
    order = np.arange(len(room))
    value = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint64)
    width = 1
    while width < min(8, length):  # the first bytes as one number
        step = min(width, length - width)
        ahead = np.append(value[step:], np.zeros(min(step, len(value)), np.uint64))
        value = (value << np.uint64(8 * step)) | (ahead & np.uint64((1 << 8 * step) - 1))
        width += step
    order, rank = _shared_ranks(order[room >= width], value[room >= width])
    while width < length and len(order):  # then twice as many bytes each time
        step = min(width, length - width)
        ranks = np.full(len(room), -1, np.int64)
        ranks[order] = rank
        order = order[room[order] >= width + step]
        order = order[ranks[order + step] >= 0]  # what is unique from there on is unique from here on
        order, rank = _shared_ranks(order, ranks[order] * len(room) + ranks[order + step])
        width += step
    twice = np.repeat(copied, size + 1) & (room >= length)
    twice[order] = True
    return twice


def _shared_ranks(places: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose value another one has too, in the order of their values, and the ranks of these."""
    order = np.argsort(value)
    value = value[order]
    new = np.append(True, value[1:] != value[:-1])[:len(value)]
    shared = ~(new & np.append(new[1:], True)[:len(value)])
    return places[order[shared]], np.cumsum(new)[shared] - 1


def repeated_parts(docs: DataFrame, length: int, bytes_at_once: int) -> DataFrame:
    """(doc_id, start, stop): parts of (doc_id, text) that repeats of ``length`` bytes cover."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            found = [stretches(t, length) for t in text_bytes(batch.column(1))]
            key, start, size, content = (np.concatenate(c) for c in zip(*found))
            ids = np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column(0).take(pa.array(ids)),
                 pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(content.astype(np.uint64).view(np.int64))], ["key", "doc_id", "at", "size", "content"])

    rows = docs.mapInArrow(keyed, "key bigint, doc_id bigint, at int, size int, content bigint")
    same_key = Window.partitionBy("key")
    alike = F.min("content").over(same_key) == F.max("content").over(same_key)
    stored = stage(rows.withColumn("n", F.count(F.lit(1)).over(same_key)).withColumn("alike", alike)
                   .where("n > 1").drop("n"), "stretches")
    # equal stretches that share their key with no other one repeat as a whole
    whole = stored.where("alike").select("doc_id", F.col("at").cast("bigint").alias("start"),
                                         (F.col("at") + F.col("size")).cast("bigint").alias("stop"))
    again = stored.where("not alike")
    distinct = stage(again.groupBy("key", "content").agg(
        F.min(F.struct("doc_id", "at", "size")).alias("one"), F.least(F.count(F.lit(1)), F.lit(2)).alias("copies"))
        .select("key", "content", "copies", "one.*"), "distinct-stretches")
    total = distinct.agg(F.sum("size")).first()[0] or 0
    parts = 1 + total // bytes_at_once
    wanted = distinct.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct(
        F.pmod("key", F.lit(parts)).alias("part"), "content", "copies", "at", "size")).alias("cuts"))
    cuts = (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
            .select(F.encode("text", "UTF-8").alias("raw"), F.explode("cuts").alias("c"))
            .select("c.part", "c.content", "c.copies", F.expr("substring(raw, c.at + 1, c.size)").alias("raw")))

    def find(group: pd.DataFrame) -> pd.DataFrame:
        texts, content = [bytes(raw) for raw in group["raw"]], group["content"].to_numpy()
        twice = np.append(repeated_starts(texts, group["copies"].to_numpy() > 1, length), False)
        edge = np.flatnonzero(np.diff(twice.astype(np.int8), prepend=0)).reshape(-1, 2)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        owner = np.searchsorted(starts, edge[:, 0], side="right") - 1
        return pd.DataFrame({"content": content[owner], "first": edge[:, 0] - starts[owner],
                             "last": edge[:, 1] - 1 - starts[owner]})

    found = cuts.groupBy("part").applyInPandas(find, "content bigint, first bigint, last bigint")
    return again.join(found, "content").select(
        "doc_id", (F.col("at") + F.col("first")).alias("start"),
        (F.col("at") + F.col("last") + length).alias("stop")).union(whole)


def cut_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                bytes_at_once: int = 1 << 19) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) without any byte of a repeated string.

    A string of ``length`` bytes repeats if it also starts anywhere else, in the same
    text too; matches never cross texts.  ``kept`` has the other bytes in order, which
    need not be whole characters.  Null and shorter texts keep all they have.  Keys
    must be unique.
    """
    docs = id_and_text(docs, id_col, text_col)
    gone = (repeated_parts(docs, length, bytes_at_once).groupBy(F.col("doc_id").alias("_id"))
            .agg(F.collect_set(F.struct("start", "stop")).alias("gone")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                kept, at, spans = [], 0, 0
                for part in sorted(parts or [], key=lambda p: p["start"]):
                    if part["start"] > at or not spans:
                        kept.append(text[at:part["start"]])
                        spans += 1
                    at = max(at, part["stop"])
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            n, removed, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "gone")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
