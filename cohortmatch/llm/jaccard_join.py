"""Documents whose sets of word shingles are alike, by a grouped prefix join.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of at least 0.75.  The join is exact and compares no more than it must:

1. Equal sets are one class from the start.
2. A set with more than a quarter of its shingles found in no other set can't link.
   A hash sample of all shingles proves that for most sets without a full count.
3. Of the others, linked sets share one of their rarest shingles (their prefix).
   Sets with a rare shingle in common are first compared with one of them.
4. Where that leaves a group in several parts, all its pairs across parts are
   compared as matrix products of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.components import connected
from cohortmatch.llm.staging import id_and_text, stage
from cohortmatch.llm.words import BASE, mix, slices, text_bytes, word_hashes

SHINGLE = 5
#: Share of all shingles that is looked at before whole sets are.
SAMPLE = 0.35
#: Sets in one side of a block of pairs.
BLOCK = 512


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one, or none."""
    words = word_hashes(texts, lower=True)
    hashes, at = words.windows(SHINGLE)
    cut = np.searchsorted(at, words.bound)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cut, cut[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE)):
        whole = int(words.counts[i])
        for h in words.hashes[words.bound[i]:words.bound[i + 1]].tolist():
            whole = (whole * BASE + h) % 2 ** 64
        sets[i] = mix(np.array([whole], np.uint64))
    return sets


def set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(BASE)).sum(dtype=np.uint64)])).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in (part for whole in batches for part in slices(whole, 1)):
        yield batch.column(0), shingle_sets(text_bytes(batch.column(1)))


def classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set) for every document; set is null without shingles."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set"])

    return docs.mapInArrow(summarise, "doc_id bigint, n_shingles bigint, set bigint")


def lone_shingles(docs: DataFrame, sample: float) -> DataFrame:
    """(set, lone): how many sampled shingles of a set are in no other set."""
    limit = np.uint64(int(sample * 2.0 ** 63) * 2 - 1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for _, sets in _sets(batches):
            own = {set_hash(s): s[:np.searchsorted(s, limit)] for s in sets if len(s)}
            own = {k: s for k, s in own.items() if k not in seen}
            seen.update(own)
            if own:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(own.values())).view(np.int64)),
                     pa.array(np.repeat(np.array(list(own), np.int64), [len(s) for s in own.values()]))],
                    ["shingle", "set"])

    return (docs.mapInArrow(emit, "shingle bigint, set bigint").groupBy("shingle")
            .agg(F.min("set").alias("set"), F.max("set").alias("other")).where("set = other")
            .groupBy("set").agg(F.count(F.lit(1)).alias("lone")))


def prefixes(sets: DataFrame) -> DataFrame:
    """(shingle, id, n, spare): the rarest shared shingles of each of ``sets`` (id, n, shingles).

    A quarter of a set, rarest shingles first, must meet the same part of any set
    it links with.  Shingles that are in no other set take up their places;
    ``spare`` is the number of places that they leave.
    """
    rows = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    often = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = (rows.join(often, "shingle").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared")))
    spare = (F.floor(F.col("n") / 4) + 1 - (F.col("n") - F.size("shared"))).cast("int")
    return (shared.withColumn("spare", spare).where("spare > 0")
            .select("id", "n", "spare", F.explode(F.slice("shared", 1, F.col("spare"))).alias("s"))
            .select("s.shingle", "id", "n", "spare"))


def compare_with_one(prefix: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) of each set with the most typical set of every shingle it shares."""
    first = prefix.groupBy("shingle").agg(
        F.max_by(F.struct("id", "n"), F.struct(F.col("spare") / F.col("n"), "id")).alias("one"))
    pairs = (prefix.join(first, "shingle")
             .where("id <> one.id and 4 * least(n, one.n) >= 3 * greatest(n, one.n)")
             .select(F.col("id").alias("a"), F.col("one.id").alias("b")).distinct())
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = both.withColumn("c", F.size(F.array_intersect("x", "y")))
    return common.where("100 * c >= 75 * (size(x) + size(y) - c)").select("a", "b")


def compare_across(prefix: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (a, b) between sets that share a rare shingle but not yet a label."""
    told = (prefix.select("shingle", "id").join(labels, prefix["id"] == labels["node"], "left")
            .select("shingle", "id", F.coalesce("label", "id").alias("label")))
    split = (told.groupBy("shingle").agg(F.min("label").alias("home"), F.max("label").alias("last"))
             .where("home < last").select("shingle", "home"))
    members = stage(told.join(split, "shingle").select("home", "id", "label").distinct(), "members")
    blocks = (members.groupBy("home").agg(F.count(F.lit(1)).alias("size"))
              .withColumn("blocks", F.ceil(F.col("size") / BLOCK)))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    placed = (members.join(blocks, "home").withColumn("mine", mine).withColumn("other", other)
              .select("home", "id", "label", "mine", F.least("mine", "other").alias("i"),
                      F.greatest("mine", "other").alias("j"))
              .join(sets.select("id", "shingles"), "id"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        n = group["shingles"].map(len).to_numpy()
        codes, found = pd.factorize(np.concatenate(group["shingles"].to_numpy()))
        row, label = np.repeat(np.arange(len(n)), n), group["label"].to_numpy()
        common = np.zeros((len(n), len(n)), np.float32)
        for at in range(0, len(found), 4096):
            here = (codes >= at) & (codes < at + 4096)
            part = np.zeros((len(n), min(4096, len(found) - at)), np.float32)
            part[row[here], codes[here] - at] = 1
            common += part @ part.T
        alike = 100 * common >= 75 * (n[:, None] + n[None, :] - common)
        a, b = np.nonzero(np.triu(alike & (label[:, None] != label[None, :])))
        ids = group["id"].to_numpy()
        links = pd.DataFrame({"a": ids[a], "b": ids[b], "x": label[a], "y": label[b]})
        return links.drop_duplicates(["x", "y"])[["a", "b"]]

    return placed.groupBy("home", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document itself included.  Texts without words have no shingles and link with
    nothing.  Repeated rows are equal documents.
    """
    docs = id_and_text(docs, id_col, text_col)
    told = stage(classes(docs), "shingle-classes")
    unique = (told.where("set is not null").groupBy("set")
              .agg(F.min("doc_id").alias("id"), F.min("n_shingles").alias("n")))
    able = stage(unique.join(lone_shingles(docs, SAMPLE), "set", "left")
                 .where("4 * coalesce(lone, 0) <= n").select("id"), "linkable")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["id", "n", "shingles"])

    sets = stage(docs.join(able, docs["doc_id"] == able["id"], "left_semi")
                 .mapInArrow(whole, "id bigint, n bigint, shingles array<bigint>"), "shingle-sets")
    prefix = stage(prefixes(sets), "prefixes")
    links = stage(compare_with_one(prefix, sets), "first-links")
    more = compare_across(prefix, sets, connected(links))
    labels = connected(links.union(more))
    named = (unique.join(labels, unique["id"] == labels["node"], "left")
             .select("set", F.coalesce("label", "id").alias("component_id")))
    return (told.join(named, "set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row of ``docs``, with all its columns, that has the smallest key of each group.

    Of several rows with that key only one stays of those that are alike.
    """
    alike = similar_documents(docs, id_col, text_col)
    copies = alike.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    kept = docs.join(copies, docs[id_col] == copies["_copy"], "left_anti")
    shared = stage(docs.groupBy(F.col(id_col).alias("_shared")).agg(F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("_shared"), "shared-keys")
    if shared.isEmpty():
        return kept
    same = kept[id_col].eqNullSafe(shared["_shared"])
    rows = stage(kept.join(shared, same, "left_semi").dropDuplicates([id_col, text_col])
                 .withColumn("_row", F.monotonically_increasing_id()), "rows-with-shared-keys")
    first = (similar_documents(rows, "_row", text_col).where("doc_id = component_id")
             .select(F.col("doc_id").alias("_first")))
    return kept.join(shared, same, "left_anti").unionByName(
        rows.join(first, rows["_row"] == first["_first"], "left_semi").drop("_row"))
