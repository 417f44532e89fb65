"""Token ids of whole texts by a byte-level BPE vocabulary, encoded word by word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortmatch.llm.words import slices

#: White space other than blanks and line ends, next to which pieces are not independent.
OTHER_SPACE = re.compile(r"[^\S \n]")
PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: A comma or full stop between a letter and a blank, which BPE never joins with the letter.
STOP = r"([A-Za-z])([,.])( |$)"
#: How byte-level vocabularies write a blank and a line end.
BLANK = "\u0120"
LINE_END = "\u010a"
#: Words that the library encodes as one text.
TOGETHER = 30


@dataclass
class WordIds:
    """Distinct ``words``; the ids of word ``i`` are those of ``ids`` from ``stop[i] - size[i]`` to before ``stop[i]``.

    Words that can't be encoded on their own have a ``size`` of 0.
    """

    words: pa.Array
    ids: np.ndarray
    size: np.ndarray

    @cached_property
    def stop(self) -> np.ndarray:
        return np.cumsum(self.size, dtype=np.int64)

    def __add__(self, other: WordIds) -> WordIds:
        return WordIds(pa.concat_arrays([self.words, other.words]), np.concatenate([self.ids, other.ids]),
                       np.concatenate([self.size, other.size]))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file and remembers the ids of frequent words.

    Byte-level BPE never joins a character with white space after it, so a text
    falls into words (each with the blank before it) whose ids don't depend on
    their surroundings.  The library encodes each distinct word once, many in one
    call; the first ``keep`` distinct words stay for later texts.  Texts with repeated
    or unusual white space are encoded in larger pieces or whole.
    """

    def __init__(self, path: str, keep: int = 250_000):
        # Spark runs a process for each core; more threads in each only take memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.splitter = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        #: Which ids start with a blank or a line end.
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] in (BLANK, LINE_END)]] = True
        self.keep = keep
        line_end = self._ids(["\n"])
        self.known = WordIds(pa.array(["\n"]), line_end, np.array([len(line_end)], np.int32))

    def _ids(self, texts: list[str]) -> np.ndarray:
        # a few at a time: the library's results take far more memory than the ids
        return np.concatenate([np.zeros(0, "<u4"), *(
            np.array(e.ids, "<u4") for at in range(0, len(texts), 100)
            for e in self.tokenizer.encode_batch_fast(texts[at:at + 100], add_special_tokens=False))])

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, which start with a blank or a line end and hold no other, and how many each has."""
        cuts = np.arange(0, len(words) + TOGETHER, TOGETHER, np.int32).clip(max=len(words))
        ids = self._ids(pc.binary_join(pa.ListArray.from_arrays(cuts, words), "").to_pylist())
        return ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids)).astype(np.int32)

    def _fresh(self, words: pa.Array) -> WordIds:
        """The ids of distinct words.

        A word that starts with NUL has no blank before it; any other has one.
        """
        is_plain = pc.and_(pc.string_is_ascii(words), pc.ascii_is_alpha(words))
        plain, rest = words.filter(is_plain), words.filter(pc.invert(is_plain)).to_pylist()
        alone = [w for w in rest if w.lstrip("\0").split() == [w[w[:1] == "\0":]]]
        tied = list(set(rest).difference(alone))
        self.tokenizer.pre_tokenizer = None  # words of letters need no splitting
        letters = WordIds(plain, *self._joined(pc.binary_join_element_wise(BLANK, plain, "")))
        self.tokenizer.pre_tokenizer = self.splitter
        # a line end stands in for the missing blank, and its own id is then left out
        bare = np.array([w[0] == "\0" for w in alone], bool)
        told = pa.array(["\n" + w[1:] if b else " " + w for w, b in zip(alone, bare)], pa.string())
        ids, size = self._joined(told)
        ids = np.delete(ids, (np.cumsum(size) - size)[bare])
        return letters + WordIds(pa.array(alone, pa.string()), ids, size - bare) + WordIds(
            pa.array(tied, pa.string()), ids[:0], np.zeros(len(tied), np.int32))

    def _word_ids(self, words: pa.Array) -> tuple[WordIds, np.ndarray]:
        """Ids of many words, and the place of each of the distinct ``words`` among them."""
        at = pc.index_in(words, self.known.words)
        fresh = self._fresh(words.filter(pc.is_null(at)))
        found = self.known + fresh
        new_at = pc.add(pc.index_in(words, fresh.words), len(self.known.words))
        if len(found.words) <= self.keep:
            self.known = found
        return found, pc.coalesce(at, new_at).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        marked = pc.replace_substring(pc.binary_join_element_wise("\0", texts, ""), "\n", " \n \0")
        marked = pc.replace_substring_regex(marked, STOP, "\\1 \0\\2\\3")
        split = pc.split_pattern(marked, " ")
        words = split.flatten().dictionary_encode()
        found, place = self._word_ids(words.dictionary)
        word = place[words.indices.to_numpy()]
        size = found.size[word]
        stop = np.cumsum(size, dtype=np.int64)
        at = np.repeat((found.stop[word] - stop).astype(np.int32), size)
        at += np.arange(len(at), dtype=np.int32)
        out = found.ids[at]
        bound = split.offsets.to_numpy() - split.offsets[0].as_py()
        tied = np.concatenate([[0], np.cumsum(size == 0)])[bound]
        stop = np.concatenate([[0], stop])[bound]
        nul = pc.match_substring(texts, "\0").to_pylist()
        for row, has_nul in enumerate(nul):
            if has_nul or tied[row] < tied[row + 1]:
                yield self._whole(texts[row].as_py())
            else:
                yield out[stop[row]:stop[row + 1]].tobytes()

    def _whole(self, text: str) -> bytes:
        if not text:
            return b""
        if OTHER_SPACE.search(text) or "\0" in text:
            return self._ids([text]).tobytes()
        return self._ids(PIECES.findall(text)).tobytes()


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for the file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def encoded_texts(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
                  at_once: int = 4 << 20) -> Iterator[list[tuple[int | None, bytes]]]:
    """(doc_id, ids and then ``end_id``) for rows of doc_id and text, ``at_once`` bytes at a time."""
    end = array("I", [end_id]).tobytes()
    for part in (part for whole in batches for part in slices(whole, 1, at_once)):
        ids = text_encoder(path).encode(part.column(1))
        yield [(key, own + end) for key, own in zip(part.column(0).to_pylist(), ids)]
