"""Quality rules: plain counts, and how far a text strays from its language.

For every language the corpus gives two reference distributions: kinds of
characters, and the language's most common words.  A document is compared with
its language by the Jensen-Shannon distance (0: equal, 1: nothing in common) and
rejected beyond a limit.  Short texts vary too much for that and pass, and so do
texts whose language is unknown or too rare in the corpus to give a reference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.llm.staging import stage
from cohortmatch.llm.words import slices, text_bytes, word_hashes

SYMBOLS = b"#*$%&|<>"
#: Kinds of bytes: 0 white space, 1 a-z, 2 A-Z, 3 digits, 4 symbols, 5 other ASCII,
#: 6 first bytes of characters beyond ASCII, 7 their further bytes, which aren't counted.
KIND = bytes(0 if b <= 32 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
             else 4 if b in SYMBOLS else 5 if b < 128 else 7 if b < 192 else 6 for b in range(256))
KINDS = 7
COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kind_distance double, word_distance double, "
          "kept boolean")


@dataclass(frozen=True)
class Limits:
    """What a document must keep to."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_kind_distance: float = 0.31
    max_word_distance: float = 0.45
    #: Texts with fewer words aren't compared by their common words.
    min_words_to_compare: int = 100


#: Of a language: shares of character kinds; words and their shares,
#: with the share of all other words last.
Reference = tuple[np.ndarray, list[bytes], np.ndarray]


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        common: int = 40, min_words: int = 20_000) -> dict[str, Reference]:
    """References of every language with at least ``min_words`` words.

    All words are counted; the ``common`` most frequent ones are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in pc.unique(langs).to_pylist():
                texts = batch.column(1).filter(pc.equal(langs, lang))
                joined = b" ".join(text_bytes(texts))
                kinds = np.bincount(np.frombuffer(joined.translate(KIND), np.uint8), minlength=8)
                words = pa.array([joined.lower()]).cast(pa.binary())
                words = pc.ascii_split_whitespace(words.cast(pa.string())).flatten()
                seen = pc.value_counts(words)
                seen = seen.filter(pc.not_equal(seen.field("values"), ""))
                word = pa.concat_arrays([pa.array([""] * (KINDS + 1)), seen.field("values")])
                kind = np.concatenate([np.arange(KINDS), [-1], np.full(len(seen), -2)]).astype(np.int32)
                n = np.concatenate([kinds[:KINDS], [len(words)], seen.field("counts").to_numpy()])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(word)), word, pa.array(kind), pa.array(n, pa.int64())],
                    ["lang", "word", "kind", "n"])

    counted = (docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
               .where("lang <> ''").mapInArrow(count, "lang string, word string, kind int, n bigint"))
    total = stage(counted.groupBy("lang", "kind", "word").agg(F.sum("n").alias("n")), "word-counts")
    top = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "word")
    size = F.max(F.when(F.col("kind") == -1, F.col("n"))).over(Window.partitionBy("lang"))
    rows = (total.withColumn("place", F.row_number().over(top)).where(F.col("place") <= common)
            .withColumn("size", size).where(F.col("size") >= min_words)
            .orderBy("lang", "kind", "place").collect())
    out = {}
    for lang in {r["lang"] for r in rows}:
        own = [r for r in rows if r["lang"] == lang]
        kinds = np.array([r["n"] for r in own if r["kind"] >= 0], float)
        words = [(r["word"].encode(), r["n"]) for r in own if r["kind"] == -2]
        known = np.array([n for _, n in words] + [max(0, own[0]["size"] - sum(n for _, n in words))], float)
        out[lang] = (kinds / max(1, kinds.sum()), [w for w, _ in words], known / max(1, known.sum()))
    return out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the rows of ``p`` from the distribution ``q``."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        far = (np.nansum(p * np.log2(p / middle), axis=1) + np.nansum(q * np.log2(q / middle), axis=1)) / 2
    return np.sqrt(np.clip(far, 0, 1))


def judge(texts: list[bytes], langs: list[str | None], references: dict[str, Reference],
          limits: Limits) -> dict[str, np.ndarray]:
    """The columns of ``COUNTS`` for each text; distances are NaN without a reference."""
    words = word_hashes(texts)
    n = words.counts
    kinds = np.array([np.bincount(np.frombuffer(t.translate(KIND), np.uint8), minlength=8)
                      for t in texts])[:, :KINDS]
    blank = np.array([len(t) - len(t.translate(None, b" \t\n\v\f\r")) for t in texts])
    chars = np.array([len(t.decode("utf-8", "replace")) for t in texts])
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]

    window, at = words.windows(3)
    owner = np.repeat(np.arange(len(texts)), n)
    window = window + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(len(window), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[at[again] + i] = True
    repeated = np.bincount(owner[covered], minlength=len(texts))

    kind_distance, word_distance = np.full(len(texts), np.nan), np.full(len(texts), np.nan)
    known = np.array([x or "" for x in langs])
    lowered = word_hashes(texts, lower=True).hashes
    for lang in set(known.tolist()) & references.keys():
        rows = np.flatnonzero(known == lang)
        kind_share, common, word_share = references[lang]
        kind_distance[rows] = divergence(kinds[rows], kind_share)
        code = word_hashes(common).hashes
        order = np.argsort(code)
        place = np.searchsorted(code, lowered, sorter=order).clip(max=max(0, len(code) - 1))
        place = order[place] if len(code) else np.zeros(len(lowered), np.int64)
        place[code[place] != lowered if len(code) else slice(None)] = len(code)
        size = len(code) + 1
        table = np.bincount(owner * size + place, minlength=size * len(texts)).reshape(-1, size)
        word_distance[rows] = divergence(table[rows], word_share)
    failed = (n < limits.min_words) | (repeated > limits.max_repeat_share * n)
    strays = (kind_distance > limits.max_kind_distance) | (
        (word_distance > limits.max_word_distance) & (n >= limits.min_words_to_compare))
    return {"n_words": n, "word_chars": chars - blank, "n_symbols": kinds[:, 4],
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]), "n_repeat_words": repeated,
            "base_failed": failed, "kind_distance": kind_distance, "word_distance": word_distance,
            "kept": ~failed & ~strays}


def rate_documents(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """doc_id and the columns of ``COUNTS`` for every document.

    A null text has no words and fails.  Where the language is null or rare, the
    distances are null and only the other rules count.
    """
    references = language_references(docs, text_col, lang_col)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            found = judge(text_bytes(batch.column(1)), batch.column(2).to_pylist(), references, limits)
            columns = [pa.array(x, from_pandas=True) for x in found.values()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *found])

    return docs.select(id_col, text_col, F.col(lang_col).cast("string")).mapInArrow(
        rate, f"doc_id {docs.schema[id_col].dataType.simpleString()}, {COUNTS}")


def good_documents(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass the rules."""
    references = language_references(docs, text_col, lang_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            langs = batch.column(lang_col).cast(pa.string()).to_pylist()
            found = judge(text_bytes(batch.column(text_col)), langs, references, limits)
            yield batch.filter(pa.array(found["kept"]))

    return docs.mapInArrow(keep, docs.schema)
