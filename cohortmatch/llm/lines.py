"""The lines of many texts at once: their normal forms and the keys by which alike lines meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortmatch.llm.words import BASE, mix

#: Runs of anything but letters and digits; single blanks between words needn't be replaced.
NOT_WORDS = r" [^\pL\pN\n]+|[^\pL\pN \n][^\pL\pN\n]*"
BLANKS = " \t\r\f\v "
#: Characters of a stretch, and most keys of a line.
STRETCH = 12
KEYS = 16
#: Characters that are hashed together, to bound the memory of a task.
CHUNK = 1_000_000


def normal_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """(text, place, normal form) of every line that isn't blank.

    The normal form has lower case and one blank between words.  Lines without letters
    or digits are equal only as they stand.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), pattern=NOT_WORDS, replacement=" ")
    for i, text in enumerate(plain):
        as_given = None
        for place, line in enumerate(text.as_py().split("\n")):
            line = line.strip(" ")
            if not line:
                as_given = as_given or texts[i].as_py().split("\n")
                line = as_given[place].strip(BLANKS)
            if line:
                yield i, place, line


def stretch_keys(lines: list[str], fuzzy_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, places in the line, keys per line): the smallest hashes of each line's stretches.

    Stretches of twelve characters start at words; all digits count as 0.  Those with
    few blanks come first: long words are rarer, so fewer unlike lines share them.
    Lines of fewer than ``fuzzy_words`` words have no keys.
    """
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[(codes >= 48) & (codes <= 57)] = 48
    ends = np.flatnonzero(codes == 10)
    begins = np.concatenate([[0], ends[:-1] + 1])
    starts = np.concatenate([[0], np.flatnonzero((codes == 32) | (codes == 10))[:-1] + 1])
    line = np.searchsorted(ends, starts)
    enough = np.bincount(line, minlength=len(lines)) >= fuzzy_words
    use = enough[line] & (starts + STRETCH <= ends[line])
    starts, line = starts[use], line[use]
    hashes, blanks = np.zeros((2, len(starts)), np.uint64)
    for i in range(STRETCH):
        code = codes[starts + i]
        hashes = hashes * np.uint64(BASE) + code
        blanks += code == 32
    hashes = (mix(hashes) >> np.uint64(3)) | (blanks << np.uint64(61))
    # a chunk has fewer than 2 ** 20 lines, which leaves 44 bits to order hashes by
    order = np.argsort((line.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    hashes, line, starts = hashes[order], line[order], starts[order]
    new = np.ones(len(line), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    hashes, line, starts = hashes[new], line[new], starts[new]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    hashes, line, starts = (x[rank < KEYS] for x in (hashes, line, starts))
    return hashes.view(np.int64), (starts - begins[line]).astype(np.int32), np.bincount(line, minlength=len(lines))


def describe_lines(batches: Iterator[pa.RecordBatch], fuzzy_words: int) -> Iterator[pa.RecordBatch]:
    """A row for each line of (doc_id, text) that isn't blank; only lines with keys carry their normal form."""
    for batch in batches:
        found: list[tuple[int, int, str]] = []
        size = 0
        for row in normal_lines(batch["text"]):
            found.append(row)
            size += len(row[2])
            if size > CHUNK:
                yield _described(batch["doc_id"], found, fuzzy_words)
                found, size = [], 0
        if found:
            yield _described(batch["doc_id"], found, fuzzy_words)


def _described(doc_ids: pa.Array, found: list[tuple[int, int, str]], fuzzy_words: int) -> pa.RecordBatch:
    texts, places, lines = zip(*found)
    keys, spots, counts = stretch_keys(list(lines), fuzzy_words)
    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    ids = np.array([xxhash.xxh64_intdigest(line.encode()) for line in lines], np.uint64).view(np.int64)
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids.take(pa.array(texts)),
        "place": pa.array(places, pa.int32()),
        "id": pa.array(ids),
        "size": pa.array([len(line) for line in lines], pa.int32()),
        "line": pa.array([line if n else None for line, n in zip(lines, counts)], pa.string()),
        "keys": pa.ListArray.from_arrays(bounds, pa.array(keys)),
        "spots": pa.ListArray.from_arrays(bounds, pa.array(spots)),
    })


#: A key of a line, the line's id and size, and the key's place in it.
KEYED = np.dtype([("key", "<i8"), ("id", "<i8"), ("size", "<i4"), ("spot", "<i4")])


def deal_keys(batches: Iterator[pa.RecordBatch], number: int, ranges: int, parts: int) -> Iterator[pa.RecordBatch]:
    """(part, data): the keys of one of the ``ranges``, many in each row, equal ones in the same part."""
    for batch in batches:
        ids, size, keys, spots = (batch.column(c) for c in ("id", "size", "keys", "spots"))
        line = np.repeat(np.arange(len(ids)), keys.value_lengths().to_numpy())
        key = keys.flatten().to_numpy()
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        use = (key % ranges == number) & is_first[line]
        found = np.empty(int(use.sum()), KEYED)
        found["key"], found["spot"] = key[use], spots.flatten().to_numpy()[use]
        found["id"], found["size"] = ids.to_numpy()[line[use]], size.to_numpy()[line[use]]
        part = found["key"] // ranges % parts
        order = np.argsort(part)
        names, cuts = np.unique(part[order], return_index=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int32()),
             pa.array([x.tobytes() for x in np.split(found[order], cuts[1:])][:len(names)], pa.binary())],
            ["part", "data"])


def keys_of_several(dealt: pa.Table) -> pa.Table:
    """The rows of ``KEYED`` in one part whose key more than one line has, each once."""
    found = np.frombuffer(b"".join(dealt["data"].to_pylist()), KEYED)
    found = found[np.argsort(found["key"])]
    same = np.diff(found["key"]) == 0
    found = found[np.append(same, False) | np.append(False, same)]
    found = found[np.lexsort((found["id"], found["key"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["key"][1:] != found["key"][:-1]) | (found["id"][1:] != found["id"][:-1])
    found = found[new]  # copies of a line count once
    _, which, lines = np.unique(found["key"], return_inverse=True, return_counts=True)
    found = found[lines[which] > 1]
    return pa.table({name: np.ascontiguousarray(found[name]) for name in KEYED.names})


def fewest_edits(one: list[str], other: list[str]) -> np.ndarray:
    """Numbers of edits below which no line of ``one`` becomes the one beside it in ``other``.

    An edit takes away at most two pairs of neighbouring characters and adds two, so it
    changes the counts of pairs by four at most.
    """
    bins = 512
    counts = []
    for lines in (one, other):
        codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), np.uint32)
        row = np.cumsum(codes == 10) - (codes == 10)
        within = (codes[:-1] != 10) & (codes[1:] != 10)
        pairs = (codes[:-1] * np.uint32(37) + codes[1:]) % bins
        counts.append(np.bincount((row[:-1] * bins + pairs)[within], minlength=len(lines) * bins))
    return -(-np.abs(counts[0] - counts[1]).reshape(-1, bins).sum(axis=1) // 4)


def common_start(x: str, y: str, i: int, j: int) -> int:
    """How many characters from ``x[i]`` and ``y[j]`` on are equal."""
    n, step = 0, 16
    while x[i + n:i + n + step] == y[j + n:j + n + step] and i + n + step <= len(x) and j + n + step <= len(y):
        n += step
        step *= 2
    while step:
        if i + n + step <= len(x) and j + n + step <= len(y) and x[i + n:i + n + step] == y[j + n:j + n + step]:
            n += step
        step //= 2
    return n


def enough_edits(x: str, y: str, limit: int, anchor: int = 10, reach: int = 60) -> int:
    """A number of edits that surely turns ``x`` into ``y``, or one above ``limit`` if none is found.

    Equal parts are skipped; after each difference the lines go on where their next
    ``anchor`` characters agree again.
    """
    i = j = edits = 0
    while edits <= limit:
        same = common_start(x, y, i, j)
        i, j = i + same, j + same
        if min(len(x) - i, len(y) - j) <= anchor:
            return edits + max(len(x) - i, len(y) - j)
        for skipped in range(reach):
            at = y.find(x[i + skipped:i + skipped + anchor], j, j + skipped + reach)
            if at >= 0:
                break
        else:
            return limit + 1
        edits += max(skipped, at - j)
        i, j = i + skipped, at
    return edits
