"""The best documents for each of a set of queries, by the terms they share.

Documents are reduced once to the queries' terms.  Blocks of them are then
searched on their own: for each query, a bitmap per document says which terms it
holds.  All documents with one bitmap share a highest possible score, so bitmaps
are taken from the highest down until no later one can reach the best found.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.llm.decontaminate import plain_words
from cohortmatch.llm.staging import id_and_text, stage

NONE = np.zeros(0, np.int32)
FOUND = "query int, doc_id bigint, score bigint"


@dataclass
class Query:
    """A query's distinct terms by number, how often it has each, and its row's id."""

    item_id: int | None
    terms: list[int]
    repeats: list[int]


def query_parts(items: DataFrame, id_col: str, text_col: str,
                part_bytes: int) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The queries in parts of about ``part_bytes`` of text, each with its terms' numbers."""
    terms: dict[bytes, int] = {}
    queries: list[Query] = []
    size = 0
    for item_id, text in id_and_text(items, id_col, text_col).toLocalIterator():
        words = Counter(plain_words(text))
        queries.append(Query(item_id, [terms.setdefault(w, len(terms)) for w in words], list(words.values())))
        size += len(text)
        if size >= part_bytes:
            yield terms, queries
            terms, queries, size = {}, [], 0
    if queries:
        yield terms, queries


def query_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and which of ``terms`` it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ends, own, counts = array("q"), array("i", [0]), [NONE], [NONE]
            for text in batch.column(1):
                words = plain_words(text.as_py())
                known = np.fromiter(filter(None.__ne__, map(terms.get, words)), np.int32)
                found, times = np.unique(known, return_counts=True)
                n.append(len(words))
                ends.append(ends[-1] + len(found))
                own.append(found)
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()),
                 *[pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(x)) for x in (own, counts)]],
                ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Block:
    """Documents by term: who has it, and what share of its weight it gives them."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        terms, counts = [table.column(c).combine_chunks() for c in ("terms", "counts")]
        self.doc_id = table.column("doc_id").to_numpy()
        length = 75 + 25 * table.column("n").to_numpy() * n_docs // max(n_terms, 1)
        doc = np.repeat(np.arange(len(self.doc_id)), np.diff(terms.offsets.to_numpy()))
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.share = (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))[order]
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.weights = weights

    def best(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_id, score) of the ``k`` best documents with a score above 0."""
        lists = [(slice(self.start[t], self.start[t + 1]), int(self.weights[t]) * times)
                 for t, times in zip(query.terms, query.repeats)
                 if self.weights[t] and self.start[t] < self.start[t + 1]]
        group, highest = self._masks(lists)
        order = np.argsort(-highest, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place, highest = place[group], highest[order]
        upto = np.cumsum(np.bincount(place, minlength=len(order)))
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, wanted = 0, 4 * k
        while at < len(order) and highest[at] > 0 and (len(found) < k or highest[at] >= scores[k - 1]):
            stop = int(np.searchsorted(upto, (upto[at - 1] if at else 0) + wanted)) + 1
            docs = np.flatnonzero((place >= at) & (place < stop))
            found = np.concatenate([found, docs])
            scores = np.concatenate([scores, self._scores(docs, lists)])
            keep = np.lexsort((self.doc_id[found], -scores))[:k]
            found, scores = found[keep], scores[keep]
            at, wanted = stop, 4 * wanted
        good = scores > 0
        return self.doc_id[found[good]], scores[good]

    def _masks(self, lists: list[tuple[slice, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Each document's group of equal term masks, and each group's highest possible score."""
        group, highest = np.zeros(len(self.doc_id), np.int64), np.zeros(1, np.int64)
        for at in range(0, len(lists), 32):
            mask = np.zeros(len(self.doc_id), np.int64)
            for bit, (own, _) in enumerate(lists[at:at + 32]):
                mask[self.doc[own]] |= 1 << bit
            both, group = np.unique(group << 32 | mask, return_inverse=True)
            highest = highest[both >> 32]
            for bit, (own, weight) in enumerate(lists[at:at + 32]):
                highest = highest + (both >> bit & 1) * weight * self.share[own].max()
        return group, highest

    def _scores(self, docs: np.ndarray, lists: list[tuple[slice, int]]) -> np.ndarray:
        total = np.zeros(len(docs), np.int64)
        for own, weight in lists:
            holders = self.doc[own]
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            total += np.where(holders[at] == docs, weight * self.share[own][at], 0)
        return total


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", part_bytes: int = 4 << 20,
           block_docs: int = 1 << 16) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each row of ``items``.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case.  A term weighs more the fewer documents hold it; further
    occurrences in a document add less and less, and in long documents less.
    Scores are integers; of equal ones the smaller doc_id comes first.  Documents
    without a common term don't appear, nor do queries without terms.  Null texts
    have no terms; repeated rows rank each for itself; an empty table of either
    kind gives an empty result.  Queries are taken ``part_bytes`` at a time, with one
    pass over all documents for each part.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    parts = [search_part(docs, terms, queries, k, block_docs)
             for terms, queries in query_parts(items, item_id_col, item_text_col, part_bytes)]
    if not parts:
        return docs.limit(0).selectExpr("doc_id item_id", "0 rank", "doc_id", "0L score")
    return reduce(DataFrame.union, parts)


def search_part(docs: DataFrame, terms: dict[bytes, int], queries: list[Query], k: int,
                block_docs: int) -> DataFrame:
    index = stage(query_terms(docs, terms), "query-terms")
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(terms), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()],
                       np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in blocks(batches, block_docs):
            block = Block(held, weights, n_docs, n_terms)
            for number, query in enumerate(queries):
                doc_id, score = block.best(query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(score), number, np.int32)), pa.array(doc_id), pa.array(score)],
                    ["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = index.mapInArrow(best, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)],
                                              "query int, item_id bigint")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches joined until they have ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield held
            held = []
    if sum(b.num_rows for b in held):
        yield held
