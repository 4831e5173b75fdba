"""Stretches of text that repeat the same words again and again."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.llm.hashing import mix
from stockrank.llm.storage import slices

#: A run has at least this many words, and two whole periods.
LEAST_WORDS = 12
#: Lags below this are followed at every word, longer ones from equal word sequences on.
SHORT = 8


def _follow(x: np.ndarray, i: int, lag: int) -> tuple[int, int]:
    """The first and last place (excluded) of the diagonal through ``i`` on which words ``lag`` apart match."""
    ends = []
    for step in (1, -1):
        at, width = i, 32
        while True:
            last = at + step * width
            low, high = (at, min(last, len(x))) if step > 0 else (max(last, lag - 1), at)
            unlike = np.flatnonzero(x[low + (step < 0) : high + (step < 0)] != x[low + (step < 0) - lag : high + (step < 0) - lag])
            if len(unlike):
                ends.append(at + unlike[0] if step > 0 else low + 1 + unlike[-1] + 1)
                break
            at, width = (high, width * 2) if step > 0 else (low, width * 2)
            if high == len(x) and step > 0 or step < 0 and low == lag - 1:
                ends.append(high if step > 0 else lag)
                break
    return int(ends[1]), int(ends[0])


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of several texts: rows of text, start, length and period, in this order.

    ``words`` has the words of all texts as numbers, ``lengths`` their number
    per text. A word and an earlier occurrence of it lie on the diagonal of
    their lag; the words that match in a row along a diagonal are its match
    length, and a run is a diagonal that matches for one period or more. Short
    lags are followed at every word. A longer one must match over many words, so
    with ``m`` the power of two for which it lies from ``2m`` to ``4m``, only each
    ``m``-th place looks for its ``m`` words at these lags. So the work grows with
    the text, however often a word occurs.
    """
    texts = len(lengths)
    ends = np.cumsum(lengths + 1)
    x = np.insert(words, np.cumsum(lengths), mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 40)).view(np.int64))
    found: list[tuple[int, int, int]] = []  # start, end, period
    for lag in range(1, SHORT):
        match = np.zeros(max(0, len(x) - lag) + 2, bool)
        match[1:-1] = x[lag:] == x[:-lag]
        edges = np.flatnonzero(match[1:] != match[:-1])
        starts, stops = edges[::2], edges[1::2] + lag
        keep = stops - starts >= max(LEAST_WORDS, 2 * lag)
        found += [(s, e, lag) for s, e in zip(starts[keep].tolist(), stops[keep].tolist(), strict=True)]

    at, text, size = np.arange(len(x)), np.repeat(np.arange(texts), lengths + 1), 1
    look = mix(x.view(np.uint64))
    while True:
        longer = lengths >= 4 * max(size, SHORT // 2)
        if not longer.any():
            break
        if size >= SHORT // 2:
            keep = longer[text]
            x, at, text, look = x[keep], at[keep], text[keep], look[keep]
            found += _long_lags(x, at, look, size, found)
        look = mix(look[: len(look) - size] * np.uint64(3) + look[size:]) if len(look) > size else look[:0]
        look = np.append(look, mix(np.arange(len(x) - len(look), dtype=np.uint64) + np.uint64(1 << 41)))
        size *= 2

    # A stretch with several periods is found once for each; the smallest counts.
    rows = np.array(found, np.int64).reshape(-1, 3)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))] if len(rows) else rows
    of = np.searchsorted(ends, rows[:, 0], "right")
    rows = np.column_stack([of, rows[:, 0] - (ends - lengths - 1)[of], rows[:, 1] - rows[:, 0], rows[:, 2]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _long_lags(x: np.ndarray, at: np.ndarray, look: np.ndarray, size: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs with a period from ``2 * size`` to below ``4 * size``; ``look`` stands for the next ``size`` words."""
    places = np.arange(2 * size, len(x), size)
    # What stands before the first word matches nothing.
    padded = np.append(mix(np.arange(2 * size, dtype=np.uint64) + np.uint64(1 << 42)), look)
    step = padded.strides[0]
    before = as_strided(padded[1:], (len(places), 2 * size), (step * size, step), writeable=False)
    row, column = np.nonzero(before == look[places][:, None])
    place, lag = places[row], 4 * size - 1 - column

    # Where both places lie in runs of much shorter periods, those runs tell how far the diagonal matches:
    # to where the first of them ends, unless both end there. In one and the same run it only repeats that run.
    inner = np.array(sorted((s, e) for s, e, p in known if 2 * p <= size), np.int64).reshape(-1, 2)
    if len(inner) and len(place):
        begin, end = inner.T
        widest = np.maximum.accumulate(np.where(end == np.maximum.accumulate(end), np.arange(len(end)), 0))

        def around(p: np.ndarray) -> np.ndarray:
            k = np.searchsorted(begin, p, "right") - 1
            return np.where((k >= 0) & (end[widest[k]] >= p + size), widest[k], -1)

        one, two = around(at[place]), around(at[place] - lag)
        length = np.minimum(end[one], end[two] + lag) - np.maximum(begin[one], begin[two] + lag)
        open_end = (end[one] == end[two] + lag) | (begin[one] == begin[two] + lag)
        new = (one < 0) | (two < 0) | ((one != two) & (open_end | (length >= lag)))
        place, lag = place[new], lag[new]
    followed: dict[int, int] = {}
    found = []
    for i, d in zip(place.tolist(), lag.tolist(), strict=True):
        if followed.get(d, -1) >= i:
            continue
        begin, end = _follow(x, i, d)
        followed[d] = end
        if end - begin >= d:
            found.append((int(at[begin - d]), int(at[begin - d]) + end - begin + d, d))
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
    for batch in slices(batches, 1):
        texts = [t.split() for t in pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()]
        lengths = np.array([len(t) for t in texts])
        words = np.fromiter((hash(w) for t in texts for w in t), np.int64, int(lengths.sum()))
        found = find_runs(words, lengths)
        for k in np.unique(found[:, 0]):
            kept = np.ones(lengths[k], bool)
            for _, start, length, period in found[found[:, 0] == k]:
                kept[start + period : start + length] = False
            texts[k] = [texts[k][i] for i in np.flatnonzero(kept)]
        offsets = pa.array(np.searchsorted(found[:, 0], np.arange(len(batch) + 1)), pa.int32())
        runs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(run))
        collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, runs), collapsed],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find stretches of words that repeat with a period, and leave one period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words stand
    between ASCII white space. A run is a stretch of words in which those one
    period apart are the same; it has the smallest such period, at least 12
    words and two whole periods, and reaches as far as it can. Returns per row
    ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by start)
    and ``collapsed``: the text with single spaces, without the words that only
    continue a run. Null and empty texts have no words. Repeated rows are
    treated one by one, and an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_runs, result)
