"""Periodic runs, shards and token alignment against brute force on made-up texts, odd rows included."""
import hashlib
import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockrank.llm.periodic_runs import find_runs, periodic_runs
from stockrank.llm.queries import repeated_runs
from stockrank.llm.shard_ring import capacities, deal, ring, shard_documents
from stockrank.llm.token_alignment import Aligner, align_tokens
from stockrank.llm.tokenization import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, shard string, runs int"


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long and repeated texts, and columns named like results."""
    words = [a + b for a in "ba ko mi ru".split() for b in ("", "n", "'s", " 12", "é", ".\n\n")]
    text = lambda seed, n: " ".join(random.Random(seed).choices(words, k=n))
    rows = [
        (1, text(1, 90)), (2, text(1, 90)), (3, None), (4, ""), (5, " "), (6, "a  b "), (7, text(2, 20000)), (8, "<s> <|endoftext|> C# ▁x 中文 😀"),
        (9, "la " * 500), (10, text(3, 9) * 7), (10, text(3, 9) * 7), (None, "x y"), (None, "x y"), (11, "\x00\x01 \t"),
    ]
    return spark.createDataFrame([(*r, "s", 0) for r in rows], SCHEMA)


def runs_by_definition(words):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = period
        while i < n:
            j = i
            while j < n and words[j] == words[j - period]:
                j += 1
            if j - i + period >= max(12, 2 * period):
                found.setdefault((i - period, j), period)
            i = j + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_definition():
    rnd = random.Random(5)
    for _ in range(60):
        texts = []
        for _ in range(6):
            letters = rnd.choice([1, 2, 3, 50])
            words = rnd.choices(range(letters), k=rnd.choice([0, 1, 12, 90]))
            for _ in range(rnd.randrange(4)):
                words += rnd.choices(range(letters), k=rnd.randint(1, 40)) * rnd.randint(2, 5) + rnd.choices(range(letters), k=3)
            texts.append(words)
        found = find_runs(np.array([w + 7 for t in texts for w in t], np.int64), np.array([len(t) for t in texts]))
        for k, words in enumerate(texts):
            assert [tuple(r[1:]) for r in found.tolist() if r[0] == k] == runs_by_definition(words)


def test_work_on_repeated_words_stays_small():
    """Many equal words, in one stretch or in several, give no quadratic number of steps; the test would not end otherwise."""
    for words in (np.ones(1_000_000, np.int64), np.tile(np.append(np.ones(3000, np.int64), 2), 300)):
        found = find_runs(words, np.array([len(words)]))
        assert [0, 0, len(words)] in found[:, :3].tolist()


def test_periodic_runs(spark, docs):
    rows = docs.collect()
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    texts = Counter()
    for r in rows:
        words = (r.text or "").encode().split()
        if len(words) < 5000:
            runs = runs_by_definition(words)
            gone = {i for s, n, p in runs for i in range(s + p, s + n)}
            texts[r.doc_id, len(words), tuple(runs), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert texts == Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found if r.n_words < 5000)
    summary = {r.doc_id: r for r in repeated_runs(docs).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert summary[3][1:] == (0, None, None, None, None, nothing, nothing)
    assert summary[9][1:7] == (1, 0, 500, 1, 500000, hashlib.sha256(b"0,500,1\n").hexdigest())
    assert periodic_runs(docs.limit(0)).isEmpty()


def test_shards_are_full_and_keep_their_keys(spark, docs):
    found = shard_documents(docs, 4).toPandas()
    counts = found.groupby("shard").size()
    assert len(found) == docs.count() and len(counts) == 4 and counts.max() - counts.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    expected = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in shard_documents(docs, 4).collect()) == expected
    assert shard_documents(docs.limit(0), 4).isEmpty()
    # One more shard takes its share; with room to spare few other rows move.
    ids = spark.range(20000).selectExpr("id as doc_id", "string(id) as text")
    for slack, most in ((0.0, 0.12), (0.25, 0.06)):
        before, after = (shard_documents(ids, n, slack).toPandas().set_index("doc_id").shard for n in (24, 25))
        assert ((before != after) & (after != 24)).mean() < most
        assert after.value_counts().max() <= np.ceil(20000 * (1 + slack) / 25)


def test_deal_equals_keys_asking_one_by_one():
    _, owner = ring(5, 3)
    waiting = np.array([0, 40, 1, 0, 7, 3, 3, 0, 0, 90, 2, 1, 1, 0, 0])
    room = capacities(int(waiting.sum()), 5, 0.0)
    free, expected = room.copy(), Counter()
    left = {a: int(n) for a, n in enumerate(waiting)}
    for step in range(len(owner)):
        for a in left:
            shard = owner[(a + step) % len(owner)]
            n = min(left[a], free[shard])
            left[a] -= n
            free[shard] -= n
            expected[a, int(shard)] += int(n)
    got = Counter()
    for a, low, high, shard, _ in deal(waiting, owner, room):
        got[a, shard] += high - low
    assert got == +expected and not free.any()


def test_alignment_equals_brute_force(spark, docs):
    a_file, b_file = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a_model.encode_special_tokens = True
    spelled = encoder(a_file, True).pieces, encoder(b_file).pieces
    expected, texts = [], Counter()
    for r in docs.collect():
        sides = [a_model.encode(f" {r.text}", add_special_tokens=False).ids, b_model.encode(r.text)] if r.text else [[], []]
        ends = [np.cumsum([len(p[i]) for i in ids], dtype=int).tolist() for p, ids in zip(spelled, sides)]
        if any(b"".join(p[i] for i in ids) != f" {r.text}".encode() for p, ids in zip(spelled, sides)):
            sides, ends = [[], []], [[], []]
        cuts = sorted({*ends[0]} & {*ends[1]})
        part = lambda ids, end, low, high: ids[bisect_right(end, low) : bisect_right(end, high)]
        groups = [[part(ids, end, *cut) for ids, end in zip(sides, ends)] for cut in zip([0, *cuts], cuts)]
        links, i, j = [], 0, 0
        while i < len(sides[0]):
            links.append((sides[0][i], sides[1][j]))
            i, j = i + (ends[0][i] <= ends[1][j]), j + (ends[1][j] <= ends[0][i])
        texts.update(set(links))
        written = ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)
        expected.append((r.doc_id, *map(len, sides), len(cuts), links, hashlib.sha256(written.encode()).hexdigest() if written else ""))
    best = defaultdict(int)
    for (a, _), n in texts.items():
        best[a] = max(best[a], n)
    rows = Counter(
        (*r[:4], len(r[4]), r[5], sum(texts[k] == best[k[0]] for k in r[4]), sum(texts[k] for k in r[4])) for r in expected
    )
    assert Counter(tuple(r) for r in align_tokens(docs, a_file, b_file).collect()) == rows
    assert align_tokens(docs.limit(0), a_file, b_file).isEmpty()


def test_links_are_stored_text_by_text():
    """However many texts a task aligns, a stored row holds one text's links."""
    found = Aligner(tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).chunk(pa.array([1, 2, 3]), pa.array(["one two two", None, "two"]))
    assert found["doc_id"].to_pylist() == [1, 2, 3]
    held, pairs = found["place"].to_pylist(), found["pair"].to_pylist()
    assert [len(p) for p in held] == [2, 0, 1] and held[2][0] in held[0] and [len(p) for p in pairs] == [2, 0, 0]
    assert found["times"].to_pylist()[0][held[0].index(held[2][0])] == 2
