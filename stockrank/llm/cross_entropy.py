"""Scoring documents by the difference of two language models' losses."""
from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.llm.hashing import ALPHANUMERIC, LOWER, NOT_SPACE, sequence_hashes, span_hashes

#: Characters of text that are counted and scored together.
CHUNK = 1 << 23
#: Stands after each text, and so also before the next one's first word.
END = np.uint64(1)

SPACE, MARKS, WORD, SIGN = range(4)
KIND = np.where(ALPHANUMERIC[LOWER], WORD, np.where(NOT_SPACE, MARKS, SPACE)).astype(np.uint8)


def words(text: str | None) -> np.ndarray:
    """One hash per word or run of punctuation; ASCII letters count as lower case.

    Scripts that put no spaces between words (Chinese, Japanese, Thai, Lao,
    Tibetan, Burmese, Khmer) and symbols such as emoji give one word per character.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    kind, cut = KIND[raw], np.zeros(len(raw), bool)
    lead = np.flatnonzero(raw >= 0xE0)
    if len(lead):
        a, b = raw[lead], raw[lead + 1]
        alone = (a >= 0xE3) & (a <= 0xE9) | (a >= 0xF0) | (a == 0xE0) & (b >= 0xB8)
        alone |= (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F)) | (a == 0xE2) & (b >= 0xBA)
        at = lead[alone]
        cut[at] = True
        for k in range(3):
            kind[at + k] = SIGN
        kind[at[raw[at] >= 0xF0] + 3] = SIGN
    cut[0] = True
    cut[1:] |= kind[1:] != kind[:-1]
    starts = np.flatnonzero(cut)
    ends, seen = np.append(starts[1:], len(raw)), kind[starts] != SPACE
    return span_hashes(raw, starts[seen], ends[seen])


class Chunk:
    """The words of some documents, and the distinct words and word pairs among them in ascending order."""

    def __init__(self, rows: pa.Table) -> None:
        ids = rows.filter(rows["wanted"])["doc_id"].combine_chunks()
        self.docs = rows.filter(pc.invert(rows["wanted"]))
        self.target = pc.is_in(self.docs["doc_id"], value_set=ids, skip_nulls=True).to_numpy().astype(np.int64)
        found = [words(t.as_py()) for t in self.docs["text"]]
        self.sizes = np.array([len(f) for f in found], np.int64)
        flat = np.concatenate([x for f in found for x in (f, [END])] or [[]]).astype(np.uint64)
        self.doc = np.repeat(np.arange(len(found)), self.sizes + 1)
        self.is_word = flat != END
        pairs = sequence_hashes(np.concatenate([[END], flat]).astype(np.uint64), 2)
        self.keys, at = np.unique(np.concatenate([flat, pairs]), return_inverse=True)
        self.word, self.pair = at[: len(flat)], at[len(flat) :]

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All keys with their counts in all and in the target documents; key 0 counts all words."""
        n = np.bincount(self.word, minlength=len(self.keys)) + np.bincount(self.pair, minlength=len(self.keys))
        chosen = self.target[self.doc] > 0
        t = np.bincount(self.word[chosen], minlength=len(self.keys)) + np.bincount(self.pair[chosen], minlength=len(self.keys))
        total = [len(self.word)], [chosen.sum()]
        return np.append(np.uint64(0), self.keys), np.concatenate([total[0], n]), np.concatenate([total[1], t])

    def own(self, at: np.ndarray) -> np.ndarray:
        """How often each entry of ``at`` occurs in its own document."""
        _, back, n = np.unique(self.doc * len(self.keys) + at, return_inverse=True, return_counts=True)
        return n[back]

    def losses(self, everywhere: np.ndarray, in_target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's mean loss under the target and the background model, from the corpus counts of ``counts``' keys."""
        own_word, own_pair, rare = self.own(self.word), self.own(self.pair), 1 / max(everywhere[0], 1)
        means = []
        for seen, share in ((in_target, self.target), (everywhere, np.ones_like(self.target))):
            share, total, seen = share[self.doc], seen[0], seen[1:]
            size = total - share * (self.sizes + 1)[self.doc]
            before = np.roll(seen[self.word], 1) - share * np.roll(own_word, 1)
            p = mixed(seen[self.word] - share * own_word, size, rare)
            p = mixed(seen[self.pair] - share * own_pair, before, p)
            means.append(np.bincount(self.doc, -np.log(p) * self.is_word, len(self.sizes)) / np.maximum(self.sizes, 1))
        return means[0], means[1]


def mixed(n: np.ndarray, total: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The mean of the share ``n / total`` and a less specific probability; that one alone where nothing was seen."""
    return np.where(total > 0, (n / np.maximum(total, 1) + otherwise) / 2, otherwise)


def _packed(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    """Runs of ``sizes`` values, compressed with equal bytes side by side."""
    runs = np.split(values.astype(np.uint64, copy=False), np.cumsum(sizes)[:-1])
    return pa.array([pa.compress(run.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) for run in runs], pa.binary())


def _flat(sizes: pa.ChunkedArray, packed: pa.ChunkedArray) -> np.ndarray:
    runs = [
        np.frombuffer(pa.decompress(run, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size).T.copy().view(np.uint64).ravel()
        for size, run in zip(sizes.to_pylist(), packed.to_pylist(), strict=True)
    ]
    return np.concatenate([np.empty(0, np.uint64), *runs])


def _totals(rows: pa.Table) -> pa.Table:
    """For each chunk's keys in one bucket, their counts in the whole corpus."""
    # Keys travel as differences, which are smaller.
    sizes = rows["size"].to_numpy()
    steps = _flat(rows["size"], rows["key"])
    keys = np.concatenate([np.empty(0, np.uint64), *(np.cumsum(k, dtype=np.uint64) for k in np.split(steps, np.cumsum(sizes)[:-1]))])
    _, at = np.unique(keys, return_inverse=True)
    sums = [_packed(sizes, np.bincount(at, _flat(rows["size"], rows[c]))[at]) for c in ("n", "t")]
    return pa.table([rows["chunk"], rows["bucket"], rows["size"], *sums], ["chunk", "bucket", "size", "n", "t"])


def loss_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How much likelier each text is under a model of the target documents than of all.

    ``docs`` has ``doc_id`` and ``text``; ``targets`` has the ``doc_id`` of each
    target document, repeats and unknown ids allowed. Two models count words and
    pairs of neighbouring words, one in the target documents, one in all. A
    word's probability is the mean of its share after the word before it, its
    share among all words, and an equal share for each word of the corpus, the
    first with weight 1/2, the others with 1/4. A document's own words are taken
    out of both models before it is scored, or it would only find itself.

    Returns ``doc_id``, ``n_symbols`` (words and runs of punctuation),
    ``target_loss`` and ``background_loss`` (means per symbol) and ``score``,
    the first minus the second: the lower, the closer to the target. Null and
    empty texts have no symbols and null losses. Without target documents the
    target model knows nothing and all its losses are equal.

    Documents are dealt into chunks of about ``CHUNK`` characters. Each chunk
    sends its distinct words and pairs with their counts to as many buckets as
    there are chunks, in one row for each bucket that gets any, and gets back the
    sums over the corpus. So the models grow with the corpus, while a task holds
    one chunk or one bucket.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    parts = size // CHUNK + 1
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    wanted = targets.select(F.col("doc_id").cast(kind)).where("doc_id is not null").distinct()
    rows = docs.select("doc_id", "text", F.lit(False).alias("wanted")).union(wanted.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    rows = rows.select(F.pmod(place, F.lit(parts)).cast("int").alias("chunk"), "doc_id", "text", "wanted")
    borders = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)

    def count(chunk: pa.Table) -> pa.Table:
        keys, n, t = Chunk(chunk).counts()
        # Only buckets that get keys get a row: there are never more rows than keys.
        buckets, starts = np.unique(np.searchsorted(borders, keys, "right"), return_index=True)
        sizes, steps = np.diff(starts, append=len(keys)), np.diff(keys, prepend=np.uint64(0))
        steps[starts] = keys[starts]
        place = pa.array(np.full(len(buckets), chunk["chunk"][0].as_py(), np.int32)), pa.array(buckets, pa.int32())
        columns = [pa.array(sizes, pa.int32()), *(_packed(sizes, c) for c in (steps, n, t))]
        return pa.table([*place, *columns], ["chunk", "bucket", "size", "key", "n", "t"])

    def score(rows: pa.Table, sums: pa.Table) -> pa.Table:
        chunk, sums = Chunk(rows), sums.sort_by("bucket")
        target, background = chunk.losses(*(_flat(sums["size"], sums[c]).astype(np.int64) for c in ("n", "t")))
        columns = [pa.array(m, mask=chunk.sizes == 0) for m in (target, background, target - background)]
        return pa.table([chunk.docs["doc_id"], pa.array(chunk.sizes), *columns], ["doc_id", "n_symbols", "target_loss", "background_loss", "score"])

    counted = rows.groupBy("chunk").applyInArrow(count, "chunk int, bucket int, size int, key binary, n binary, t binary")
    sums = counted.groupBy("bucket").applyInArrow(_totals, "chunk int, bucket int, size int, n binary, t binary")
    return (
        rows.groupBy("chunk")
        .cogroup(sums.groupBy("chunk"))
        .applyInArrow(score, f"doc_id {kind}, n_symbols long, target_loss double, background_loss double, score double")
    )
