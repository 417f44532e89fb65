"""Piece ids of whole texts by a SentencePiece model, and texts from piece ids.

SentencePiece writes a blank as a marker and starts each text with one.  Where no
piece of the model holds a marker after another character, nothing joins across
the start of a marked word.  Each distinct marked word is then segmented once and
its ids are put wherever the word stands.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortmatch.llm.staging import id_and_text
from cohortmatch.llm.words import slices

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: Text that a model with any rewriting of characters or blanks would change.
PROBE = "  ﬁ　Ａ  ½\t\n "


class PieceEncoder:
    """A model and its table of distinct marked words with their ids.

    The table is started afresh when it holds more than ``keep`` characters, with
    40 added for each word, so a task's memory doesn't grow with its input.
    """

    def __init__(self, path: str, keep: int = 16_000_000):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.apart = (not any(MARK in p.lstrip(MARK) for p in pieces)
                      and self.model.normalize(PROBE) == MARK + PROBE.replace(" ", MARK))
        self.keep = keep
        self.size = 0
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if not self.apart:
            return self._segment(texts)
        split = [MARKED_WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        fresh = list(set().union(*split).difference(self.table))
        # the model puts the first marker before each text itself
        self.table.update(zip(fresh, self._segment([w[1:] for w in fresh])))
        self.size += sum(map(len, fresh)) + 40 * len(fresh)
        ids = [b"".join(map(self.table.__getitem__, words)) for words in split]
        if self.size > self.keep:
            self.table, self.size = {}, 0
        return ids

    def _segment(self, texts: list[str]) -> list[bytes]:
        lone = array("i", [self.model.piece_to_id(MARK)]).tobytes() if self.apart else b""
        return [array("i", ids).tobytes() if ids else lone
                for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for the model at ``path``."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the piece ids of every text, without begin and end ids.

    ``model`` is a path that all machines have.  Null and empty texts have no ids;
    repeated rows stay; an empty table gives an empty one.  Other columns are not
    read, so their names can't clash.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, 1)):
            ids = piece_encoder(model).encode(part.column(1).to_pylist())
            ends = array("i", [0])
            for own in ids:
                ends.append(ends[-1] + len(own) // 4)
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["doc_id", "ids"])

    docs = id_and_text(docs, id_col, text_col)
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text): the text that the model makes of each row's ids; null ids as none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = piece_encoder(model).model.decode(part.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    encoded = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
