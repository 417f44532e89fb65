"""Benchmark passages in documents, found by one automaton over all of them.

Texts are compared by their words: A-Z in lower case; what is neither a letter, a
digit nor outside ASCII is a gap.  Every run of ``window`` words of a benchmark
item is a pattern; an item with fewer words is one pattern.  One Aho-Corasick
automaton holds them all and reads each document once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.staging import id_and_text

#: Bytes of a text with capitals lowered and every gap character as a blank.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
              for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = ("doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items string, "
        "spans array<struct<start:int,stop:int>>")


def plain_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(PLAIN).split()


def spaced(words: list[bytes]) -> str:
    """Words with a blank before, between and after them, one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """All patterns of (item id, text), each with its number of words and its items' ids."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = plain_words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            owners.setdefault(spaced(words[at:at + size]), (size, set()))[1].add(item)
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for pattern, owner in owners.items():
        found.add_word(pattern, owner)
    found.make_automaton()
    return found


def hits(text: str, patterns: ahocorasick.Automaton | None) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, whether each is hit (empty if none is), and the items that occur."""
    words = plain_words(text)
    found = [] if patterns is None or not words else list(patterns.iter(spaced(words)))
    if not found:
        return len(words), np.zeros(0, bool), set()
    ends = np.cumsum([1 + len(w) for w in words])  # of the blank after each word
    last = np.searchsorted(ends, [end for end, _ in found]) + 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size for _, (size, _) in found], 1)
    np.add.at(change, last, -1)
    return len(words), np.cumsum(change[:-1]) > 0, set().union(*[items for _, (_, items) in found])


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code points of the original text."""
    if not len(hit):
        return []
    at = [m.span() for m in WORD.finditer(text)]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": at[a][0], "stop": at[b - 1][1]} for a, b in edge.reshape(-1, 2)]


def benchmark_items(benchmark: DataFrame, max_bytes: int) -> tuple[tuple[str, str], ...]:
    """The benchmark's (id, text) rows; an error if they exceed ``max_bytes``."""
    rows = id_and_text(benchmark, "item_id").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("item"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"benchmark texts have {size} bytes; one automaton takes {max_bytes}, "
                         "so pass the items in several tables")
    return tuple((r["item"], r["text"]) for r in rows.collect())


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       id_col: str = "doc_id", text_col: str = "text",
                       max_benchmark_bytes: int = 32 << 20) -> DataFrame:
    """One row of ``HITS`` per document: words, hit words, items and where they lie.

    ``items`` has the ids of the items with a pattern in the text, sorted as
    strings and joined by commas; ``spans`` has the hit runs in code points of the
    original text.  Null and empty texts have no words; an item without words
    occurs nowhere; an empty benchmark leaves every document clean.
    """
    items = benchmark_items(benchmark, max_benchmark_bytes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = automaton(items, window)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, hit, found = hits(text, patterns)
                rows.append({"doc_id": key, "n_words": n, "n_hit": int(hit.sum()),
                             "n_items": len(found), "items": ",".join(sorted(found)),
                             "spans": original_spans(text, hit)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                ("n_items", pa.int64()), ("items", pa.string()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

    return id_and_text(docs, id_col, text_col).mapInArrow(scan, HITS)


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                    text_col: str = "text", max_benchmark_bytes: int = 32 << 20) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark passage."""
    items = benchmark_items(benchmark, max_benchmark_bytes)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = automaton(items, window)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array([not hits(t or "", patterns)[2] for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
