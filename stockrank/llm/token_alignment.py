"""Which tokens of two tokenizers cover the same text."""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.llm.hashing import mix
from stockrank.llm.storage import slices, stored
from stockrank.llm.tokenization import encoder

PER_TEXT = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
#: One row per text: which id pairs of its chunk it holds, and how often. The chunk's first row also lists these pairs, with the number of texts that hold each.
CHUNK = PER_TEXT | {"place": pa.list_(pa.int32()), "times": pa.list_(pa.int32()), "pair": pa.list_(pa.int64()), "texts": pa.list_(pa.int64())}
CHUNK_SQL = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "place array<int>, times array<int>, pair array<long>, texts array<long>, chunk long"
)
#: Most bytes of text in a chunk. A worker's memory follows from it.
CHUNK_BYTES = 1 << 20


def _flat(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of all ranges in a row."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class Aligner:
    """Aligns the tokens of two tokenizers, window by window.

    A window reaches from one place where both tokenizers end a token before
    one that begins with a space to the next such place, so it mostly holds a
    word. Windows repeat, so of all windows with the same ids on both sides one
    is aligned for the whole chunk.
    """

    def __init__(self, path_a: str, path_b: str):
        self.sides = encoder(path_a, True), encoder(path_b, True)
        self.sizes = [np.array([len(p) for p in e.pieces], np.int64) for e in self.sides]
        a, b = (range(len(n)) for n in self.sizes)
        # How a token is written inside a group, and at its side's end.
        self.written = [f"{i}{end}" for ids, ends in ((a, ",|"), (b, ",;")) for end in ends for i in ids]

    def _align(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align windows with ``n_a`` and ``n_b`` tokens each, whose ids stand in a row in ``a`` and ``b``.

        Returns per window its groups as text, their number and the number of
        links, and the linked id pairs of all windows in a row.
        """
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        is_a, is_b = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        is_a[end_a], is_b[end_b] = True, True
        # Bytes between two ends lie in one token of each side, and two tokens share at most one such stretch.
        stops = np.flatnonzero(is_a | is_b)
        stop_a, stop_b = is_a[stops], is_b[stops]
        pairs = (a.astype(np.int64)[np.cumsum(stop_a) - stop_a] << 32) | b[np.cumsum(stop_b) - stop_b]
        last = np.searchsorted(stops, end_a[np.cumsum(n_a) - 1], "right") if len(n_a) else np.empty(0, np.int64)
        groups = np.diff(np.append(0, np.cumsum(stop_a & stop_b))[last], prepend=0)

        # Write the first side of each group, then the second.
        close_a, close_b = is_b[end_a], is_a[end_b]
        until_a, until_b = (np.append(0, np.flatnonzero(c) + 1) for c in (close_a, close_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + until_b[np.cumsum(close_a) - close_a]] = a + close_a * len(self.sizes[0])
        order[np.arange(len(b)) + until_a[np.cumsum(close_b) - close_b + 1]] = b + close_b * len(self.sizes[1]) + 2 * len(self.sizes[0])
        written = list(map(self.written.__getitem__, order.tolist()))
        ends = np.cumsum(n_a + n_b).tolist()
        return ["".join(written[i:j]) for i, j in zip([0, *ends[:-1]], ends)], groups, np.diff(last, prepend=0), pairs

    def _tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and number of ids per text for both tokenizers; none where tokens do not spell the text."""
        plain = [b" " + t if t else b"" for t in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
        spaced = pa.array(plain, pa.binary()).cast(pa.string())
        found = [self.sides[0].encode(spaced), self.sides[1].encode(texts)]
        right = np.ones(len(texts), bool)
        for side, (ids, counts) in zip(self.sides, found, strict=True):
            if side.lossless:
                continue
            pieces = list(map(side.pieces.__getitem__, ids.tolist()))
            if b"".join(pieces) != b"".join(plain):
                ends = np.cumsum(counts)
                right &= [b"".join(pieces[e - n : e]) == t for e, n, t in zip(ends, counts, plain, strict=True)]
        return [(ids[np.repeat(right, counts)], np.where(right, counts, 0)) for ids, counts in found]

    def chunk(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """Align all ``texts``; rows as described by ``CHUNK``."""
        (a, n_a), (b, n_b) = self._tokens(texts)
        (size_a, size_b), (side_a, side_b) = self.sizes, self.sides
        start_a, start_b = np.cumsum(size_a[a]) - size_a[a], np.cumsum(size_b[b]) - size_b[b]
        # Both cut all texts at the same bytes, so a shared start is a shared end of the tokens before.
        begins = np.zeros((int(start_a[-1]) if len(a) else 0) + 1, bool)
        begins[start_b[side_b.spaced[b]]] = True
        cut_a = np.flatnonzero(side_a.spaced[a] & begins[start_a]) if len(a) else np.empty(0, np.int64)
        cut_b = np.searchsorted(start_b, start_a[cut_a])
        long_a, long_b = np.diff(np.append(cut_a, len(a))), np.diff(np.append(cut_b, len(b)))

        look = np.zeros(len(cut_a), np.uint64)
        for ids, cuts, lengths in ((a, cut_a, long_a), (b, cut_b, long_b)):
            place = np.arange(len(ids)) - np.repeat(cuts, lengths)
            word = mix((ids.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
            look = mix(look) + (np.add.reduceat(word, cuts) if len(cuts) else word)
        _, first, window = np.unique(look, return_index=True, return_inverse=True)
        some_a, some_b = (ids[_flat(cuts[first], n[first])] for ids, cuts, n in ((a, cut_a, long_a), (b, cut_b, long_b)))
        names, groups, n_links, pairs = self._align(some_a, some_b, long_a[first], long_b[first])
        ends = np.searchsorted(cut_a, np.cumsum(n_a))
        of_text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        spelled = list(map(names.__getitem__, window.tolist()))
        hashed = [hashlib.sha256("".join(spelled[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip([0, *ends[:-1]], ends)]

        pair, code = np.unique(pairs, return_inverse=True)
        linked = code[_flat((np.cumsum(n_links) - n_links)[window], n_links[window])]
        held, times = np.unique(np.repeat(of_text, n_links[window]) * max(1, len(pair)) + linked, return_counts=True)
        text, place = np.divmod(held, max(1, len(pair)))
        total = lambda values: np.bincount(of_text, values[window], len(texts)).astype(np.int64)
        own = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
        all_first = np.append(0, np.full(len(texts), len(pair)))
        lists = ((own, place), (own, times), (all_first, pair), (all_first, np.bincount(place, minlength=len(pair))))
        columns = [pa.array(c).cast(t) for c, t in zip([doc_ids, n_a, n_b, total(groups), total(n_links), hashed], PER_TEXT.values(), strict=True)]
        for (ends, values), kind in zip(lists, list(CHUNK.values())[len(PER_TEXT) :], strict=True):
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values).cast(kind.value_type)))
        return pa.RecordBatch.from_arrays(columns, list(CHUNK))


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def _weigh(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """Per text of a chunk, its links weighed by how many texts of the corpus hold the same pair."""
    of_all, best = np.zeros((2, len(counts)), np.int64)
    at = counts["place"].to_numpy()
    of_all[at], best[at] = counts["texts"].to_numpy(), counts["best"].to_numpy()
    n_pairs = pc.list_value_length(chunk["place"]).to_numpy()
    place, times = (pc.list_flatten(chunk[n]).to_numpy() for n in ("place", "times"))
    text = np.repeat(np.arange(len(n_pairs)), n_pairs)
    n_best, count_sum = np.zeros(len(n_pairs), np.int64), np.zeros(len(n_pairs), np.int64)
    np.add.at(n_best, text, times * best[place])
    np.add.at(count_sum, text, times * of_all[place])
    return pa.table({n: chunk[n] for n in PER_TEXT} | {"n_best": n_best, "count_sum": count_sum})


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each text, and how usual their links are.

    ``docs`` has a long ``doc_id`` and ``text``; other columns are ignored.
    ``path_a`` names a byte-level tokenizer, which gets each text behind a
    space, ``path_b`` a SentencePiece model, which adds one. Names of special
    tokens inside texts are plain text.

    Places where both end a token cut the tokens into groups. Two tokens whose
    bytes overlap are linked; a pair of ids counts as often as there are texts
    that link it. Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the greatest
    count of its first id), ``count_sum`` (sum of the counts over all links) and
    ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2``, ids in order).
    Null and empty texts, and those that a tokenizer does not spell byte for
    byte, have no tokens: zeros and an empty string. Repeated rows count one by
    one. An empty table gives an empty result.

    Texts are encoded once, in chunks of at most 1 MB. Each chunk counts its own
    pairs before they are summed over the corpus, so usual pairs do not gather
    in one task, and gets back only the counts of its own pairs.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for number, part in enumerate(slices(batches, 1, CHUNK_BYTES), first):
            found = aligner(path_a, path_b).chunk(part.column(0), part.column(1))
            yield found.append_column("chunk", pa.array(np.full(len(found), number)))

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(chunks, CHUNK_SQL)
    found = stored(found, "aligned-chunks")
    own = found.select("chunk", F.posexplode(F.arrays_zip("pair", "texts")).alias("place", "p")).select("chunk", "place", "p.*")
    totals = stored(own.groupBy("pair").agg(F.sum("texts").alias("texts")), "pair-counts")
    first = F.shiftright("pair", 32).alias("first")
    most = totals.groupBy(first).agg(F.max("texts").alias("most"))
    totals = totals.withColumn("first", first).join(most, "first").select("pair", "texts", (F.col("texts") == F.col("most")).cast("long").alias("best"))
    counts = own.join(totals.withColumnRenamed("texts", "all"), "pair").select(F.col("chunk").alias("of"), "place", F.col("all").alias("texts"), "best")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return found.drop("pair", "texts").groupBy("chunk").cogroup(counts.groupBy("of")).applyInArrow(_weigh, result)
