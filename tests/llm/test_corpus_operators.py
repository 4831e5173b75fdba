"""Corpus operators against brute force on small made-up texts, odd rows included."""
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockrank.llm import cross_entropy, minhash_forest
from stockrank.llm.components import components
from stockrank.llm.cross_entropy import loss_difference
from stockrank.llm.decontamination import contamination, drop_contaminated, fingerprints
from stockrank.llm.embedding_dedup import close_pairs, codes, near_vectors
from stockrank.llm.hashing import ALPHANUMERIC, word_hashes
from stockrank.llm.html_text import extract_text, main_text
from stockrank.llm.language_id import drop_unidentified, identify, learn
from stockrank.llm.minhash_forest import _sketch, drop_near_duplicates, least_prefix, near_duplicates
from stockrank.llm.mixing import mix, mixed_documents
from stockrank.llm.separator_scan import document_lengths, write_flat
from stockrank.llm.storage import numbered
from stockrank.llm.token_tables import read_tokens, token_index, write_tokens
from stockrank.llm.tokenization import tokenizer_file
from stockrank.llm.url_filter import judge
from stockrank.sources.sinks import shared_folder

WORDS = [a + b for a in "ba ko mi ru se ta vo xy".split() for b in ("", "n", "r", "st", "lo")]


def text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty and very long texts, copies, near copies, and columns named like results."""
    base = text(1, 200)
    near = base.split()
    near[50] = "changed"
    rows = [
        (1, base, "s1", "a"), (2, base.upper(), "s1", "a"), (3, " ".join(near), None, "a"), (4, None, "s1", None), (5, "", "s2", None),
        (6, "  \n ", "s2", None), (7, "Ba ko", "s2", "a"), (8, "ba  KO", "s1", "b"), (9, text(2, 30000), "s1", "a"), (10, "1234 5678 !!", "s1", None),
        (13, "C# code", "s3", "a"), (11, text(3, 80) + " <|endoftext|>  tail \n", "s3", "a"), (12, "x" * 70000, "s3", None),
    ]
    return spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, source string, lang string, score int, size int")


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    ids = {x for a, b in links if a != b for x in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.root for r in found} == smallest_reachable(ids, links) and len(found) == len(ids)
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_contamination_equals_brute_force(spark, docs):
    shared = text(2, 30000).split()
    items = [(1, " ".join(shared[500:530])), (2, "BA-ko"), (3, None), (4, ""), (12, text(3, 80)), (12, text(3, 80)), (None, "x" * 70000)]
    found = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in docs.collect():
        words, hit, names = find(row.text), set(), set()
        for item, t in items:
            w = find(t)
            n = min(10, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if n and tuple(words[i : i + n]) in windows]
            hit.update(k for i in at for k in range(i, i + n))
            names |= {str(item)} if at and item is not None else set()
        got = found[row.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(names)), row.doc_id
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, none).count() == docs.count()
    assert contamination(docs.limit(0), none).isEmpty()


def test_every_shared_passage_has_a_common_fingerprint():
    for seed in range(200):
        passage = text(seed, 10)
        a, b = (f"{text(seed + k, 7 + k)} {passage} {text(seed + 2 * k, 9)}" for k in (1000, 1011))
        (at_a, marks_a), (at_b, marks_b) = (fingerprints(word_hashes(t, ALPHANUMERIC), 10) for t in (a, b))
        inside = [{(i - first, m) for i, m in zip(at.tolist(), marks.tolist())} for at, marks, first in ((at_a, marks_a, 1007), (at_b, marks_b, 1018))]
        assert any(0 <= i <= 5 for i, _ in inside[0] & inside[1])
    words = word_hashes(text(5, 3000), ALPHANUMERIC)
    assert len(fingerprints(words, 10)[0]) < len(words) / 2


def test_passages_in_random_texts_equal_brute_force(spark):
    few = lambda seed, n: " ".join(random.Random(seed).choices("abc", k=n))
    docs = [(i, few(i, 5 * i)) for i in range(60)]
    items = [(i, few(900 + i, n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 11, 12, 14, 30, 80])]
    schema = "{} long, text string"
    found = contamination(spark.createDataFrame(docs, schema.format("doc_id")), spark.createDataFrame(items[5:], schema.format("item_id")))
    for row in found.collect():
        words, hit, names = docs[row.doc_id][1].split(), set(), set()
        for item, t in items[5:]:
            n = min(10, len(t.split()))
            for i in range(len(words) - n + 1):
                if " ".join(words[i : i + n]) in {" ".join(t.split()[k : k + n]) for k in range(len(t.split()) - n + 1)}:
                    hit.update(range(i, i + n))
                    names.add(str(item))
        assert (row.n_hit, row["items"]) == (len(hit), sorted(names)), row.doc_id
        assert hit == {k for s in row.spans for k in range(s.start, s.start + s.length)}


def test_near_duplicates(spark, docs):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 85).collect()}
    assert len(found) == docs.count()
    assert [found[i][1] for i in (1, 2, 3)] == [1, 1, 1] and found[7][1] == found[8][1] == 7
    assert found[4] == (0, 4, True) and found[5] == (0, 5, True) and found[6] == (0, 6, True) and found[7][0] == 1
    kept = drop_near_duplicates(docs.union(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 14)) - {2, 3, 8}
    assert near_duplicates(docs.limit(0)).isEmpty()


def linked_sets(docs, percent):
    """Each text's smallest reachable id, from all pairs."""
    sets = {}
    for i, t in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    having = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i, s in sets.items():
        for k, n in Counter(k for x in s for k in having[x] if k < i).items():
            if 100 * n >= percent * (len(s) + len(sets[k]) - n):
                a, b = sorted((find(i), find(k)))
                root[b] = a
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = linked_sets({r.doc_id: r.text for r in docs.collect()}, 85)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 85).collect()} == expected
    # A group of many blocks: near copies, and a chain of texts that each resemble only the next.
    monkeypatch.setattr(minhash_forest, "BLOCK_SHINGLES", 2000)
    base, rnd = text(50, 120).split(), random.Random(4)
    copies = {i: " ".join([*base[:k], f"w{i}", *base[k:]]) for i, k in ((i, rnd.randrange(120)) for i in range(60))}
    chain = {100 + i: " ".join(base[4 * i :] + [f"v{k}" for k in range(4 * i)]) for i in range(12)}
    rows = {**copies, **chain, 200: text(51, 120)}
    found = near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), 80).collect()
    assert {r.doc_id: r.component_id for r in found} == linked_sets(rows, 80)


def test_large_unrelated_sets_are_no_candidates():
    rnd = np.random.default_rng(1)
    keys = []
    for _ in range(4):
        words = " ".join(map(str, rnd.integers(0, 1 << 40, 150_000)))
        keys.append(next(_sketch(iter([pa.record_batch([pa.array([1]), pa.array([words])], ["a", "b"])])))["keys"][0].as_py())
    prefixes = [k[: 1 + 2 * least_prefix(80)] for text_keys in keys for k in text_keys]
    assert len(set(prefixes)) == len(prefixes)
    with pytest.raises(ValueError):
        least_prefix(10)


def test_rows_without_an_id_of_their_own(spark):
    clean, near = text(21, 60), text(22, 60)
    rows = [(None, text(20, 60)), (None, clean), (None, near), (5, text(20, 60)), (5, text(23, 60)), (4, near), (6, clean), (6, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, text(20, 30))], "item_id long, text string")
    found = sorted(map(tuple, drop_contaminated(docs, items).collect()), key=str)
    assert found == sorted((r for r in rows if r[1] != text(20, 60)), key=str)
    named = docs.withColumn("_row", F.lit(77))
    assert {r._row for f in (drop_contaminated(named, items), drop_near_duplicates(named)) for r in f.collect()} == {77}
    found = sorted(map(tuple, drop_near_duplicates(docs).collect()))
    assert found == sorted([(4, near), (5, text(20, 60)), (5, text(23, 60)), (6, clean)])


def test_documents_take_little_room_between_steps(spark, out_dir):
    size = lambda folder: sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    rows = [(i, text(300 + i, 2000), "ab"[i % 2]) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{out_dir}/docs")
    docs = spark.read.parquet(f"{out_dir}/docs")
    items = spark.createDataFrame([(1, rows[7][1][:200])], "item_id long, text string")
    left = []
    for step in (numbered, lambda d: drop_contaminated(d, items), mixed_documents):
        before = size(shared_folder(spark))
        assert step(docs).count() > 100
        left.append((size(shared_folder(spark)) - before) / size(f"{out_dir}/docs"))
    assert left[0] < 0.9 and left[1] < 0.1 and left[2] < 0.9, left


def test_mix_reaches_targets(spark, docs):
    rows = [(i, "abc"[i % 3] if i % 7 else None, i % 50) for i in range(2000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == 2000 and found.copies.max() <= 3
    by = found.assign(taken=found.copies * found["size"]).groupby("source", dropna=False).agg(t=("taken", "sum"), want=("target", "first"), have=("source_size", "first"))
    assert (abs(by.t - by.want) <= 50).all() and by.want.sum() == pytest.approx(found["size"].sum())
    assert (by.want <= 3 * by.have + 1e-6).all()
    # Few documents of very different sizes.
    rows = [(i, "ab"[i % 2], 10 + i**3 % 3001) for i in range(120)]
    few = mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    by = few.assign(taken=few.copies * few["size"]).groupby("source").agg(t=("taken", "sum"), want=("target", "first"))
    assert (abs(by.t / by.want - 1) < 0.01).all()
    assert drop_unidentified(docs.withColumn("_language", F.lit(7)), None).columns == [*docs.columns, "_language"]
    again = mixed_documents(docs)
    assert again.columns == docs.columns and sorted(again.collect(), key=str) == sorted(mixed_documents(docs).collect(), key=str)
    assert mixed_documents(docs.limit(0)).isEmpty()


def test_tokens_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    encode = lambda t: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [2]
    expected = {r.doc_id: encode(r.text) for r in docs.collect()}
    write_tokens(docs, f"{tmp_path}/tokens", path, keep=("source",))
    tokens = read_tokens(spark, f"{tmp_path}/tokens")
    assert {r.doc_id: r.ids for r in tokens.collect()} == expected
    start = 0
    for row in token_index(tokens).orderBy("doc_id").collect():
        ids = expected[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    order = write_flat(docs, f"{tmp_path}/flat", path)
    with pytest.raises(Exception, match="can stand inside texts"):
        write_flat(docs, f"{tmp_path}/flat", path, end_id=2)
    # Blocks much smaller than a document, so that documents cross many of them.
    found = document_lengths(spark, order, block_tokens=1000).join(order, ["path", "doc_no"])
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(t) for i, t in expected.items()}


def test_unfinished_and_empty_files(spark, tmp_path):
    np.array([5, 2, 2, 7, 8], "<u2").tofile(f"{tmp_path}/a.bin")
    np.array([], "<u2").tofile(f"{tmp_path}/b.bin")
    files = spark.createDataFrame([(f"{tmp_path}/{n}.bin",) for n in "aab"], "path string")
    found = document_lengths(spark, files, end_id=2, block_tokens=2).orderBy("doc_no").collect()
    assert [(r.doc_no, r.start, r.n_tokens) for r in found] == [(0, 0, 2), (1, 2, 1), (2, 3, 2)]


def test_languages_are_told_apart(spark, docs):
    # Two made-up languages with letters of their own.
    rows = [(i, " ".join(random.Random(i).choices(["the", "and", "when"] if i % 2 else ["der", "und", "wenn"], k=40)), "en" if i % 2 else "de") for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn(known.where("doc_id < 150"))
    held = identify(known.where("doc_id >= 150"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in held)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (4, 5, 6, 10)) and odd[9][0] in ("de", "en")
    assert learn(known.limit(0)) is None and drop_unidentified(docs, None).columns == docs.columns
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}


def test_losses_equal_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(cross_entropy, "CHUNK", 50000)
    assert [len(cross_entropy.words(t)) for t in ("Ab, cd!! é1", "中文字。ab", "ไทย x", "한국 말", " \n", "a😀b")] == [5, 5, 4, 2, 0, 3]
    found = {r.doc_id: r for r in loss_difference(docs, docs.where("doc_id in (1, 7, 12)")).collect()}
    texts = {r.doc_id: [*re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", (r.text or "").lower()), "\n"] for r in docs.collect()}
    everything = sum(map(len, texts.values()))
    for i, own in texts.items():
        means = []
        for others in ({1, 7, 12} - {i}, texts.keys() - {i}):
            words, pairs = Counter(), Counter()
            for k in others:
                words.update(texts[k])
                pairs.update(zip(["\n", *texts[k]], texts[k]))
            p = lambda w: (words[w] / words.total() + 1 / everything) / 2
            q = lambda v, w: (pairs[v, w] / words[v] + p(w)) / 2 if words[v] else p(w)
            means.append(-sum(np.log(q(v, w)) for v, w in zip(["\n", *own], own[:-1])) / max(1, len(own) - 1))
        got = found[i]
        assert got.n_symbols == len(own) - 1
        assert (got.target_loss, got.background_loss) == (pytest.approx(means[0]), pytest.approx(means[1])) if len(own) > 1 else got.score is None


def test_losses_tell_a_target(spark, docs):
    found = {r.doc_id: r for r in loss_difference(docs, docs.where("doc_id = 12")).collect()}
    assert found[12].score < 0 < found[9].score and found[4].score is None and found[5].n_symbols == 0
    assert loss_difference(docs.limit(0), docs).isEmpty()
    # The same letters and letter runs everywhere: only the order of words, or of Chinese characters, differs.
    sets = [("ba ko mi ru", "ko ba ru mi"), ("山水火木", "水山木火")]
    for a, b in sets:
        rows = [(i, (a if i % 2 else b) * 3) for i in range(20)]
        mixed = spark.createDataFrame(rows, "doc_id long, text string")
        score = {r.doc_id: r.score for r in loss_difference(mixed, mixed.where("doc_id % 2 = 1 and doc_id < 10")).collect()}
        assert max(score[i] for i in range(11, 20, 2)) < min(score[i] for i in range(10, 20, 2))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 32))
    x[1000:1400] = x[0] + rng.normal(size=(400, 32)) * 0.1
    x[1400:1500] = x[1]
    x[1500:1700] = x[2] + rng.normal(size=(200, 32)) * 0.33  # cosines on both sides of the threshold
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [1.0, 2.0]), (5005, [])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    assert (found.n_links[:3000] <= true).all() and found.n_links[:3000].sum() >= 0.9999 * true.sum()
    assert (found.component_id[1000:1400] == 0).all() and (found.component_id[1400:1500] == 1).all()
    assert (found.n_links[3000:] == 0).all() and found.kept[3000:].all()
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()


def test_codes_bound_the_cosine():
    x = np.random.default_rng(5).normal(size=(300, 48))
    x[100:] = x[0] + x[100:] * 0.33
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    code, step, factor, rest = codes(unit)
    a, b, sure = close_pairs(code, step, factor, rest, 0.9)
    cosine = unit @ unit.T
    assert (cosine[a, b][sure] >= 0.9).all() and np.triu(cosine >= 0.9, 1).sum() == (cosine[a, b] >= 0.9).sum()
    assert sure.any() and not sure.all() and (abs(cosine[a, b][~sure] - 0.9) < 0.03).all()
    some = np.arange(0, 300, 3)
    again = close_pairs(code[some], step[some], factor[some], rest[some], 0.9)
    assert {*zip(some[again[0]], some[again[1]], again[2])} == {t for t in zip(a, b, sure) if t[0] % 3 == t[1] % 3 == 0}


def test_main_text(spark):
    body = "<p>" + text(4, 60) + "</p><p>Short &amp; last.</p>"
    page = f"<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>{{}}<footer>imprint {text(5, 40)}</footer>"
    expected = text(4, 60) + "\n\nShort & last."
    assert main_text(page.format(f"<div class='cookie notice'>{text(6, 50)}</div><article>{body}<section class='comments'><p>{text(7, 90)}</p></section></article>")) == expected
    assert main_text(page.format(f"<div>{body}</div>")) == expected
    assert main_text(None) == main_text("") == main_text("<script>var a='<p>b</p>'") == ""
    got = extract_text(spark.createDataFrame([(1, None, "x"), (2, "<p>a < b</p>", "y")], "page_id long, html string, text string"))
    assert [(r.page_id, r.text) for r in got.orderBy("page_id").collect()] == [(1, ""), (2, "a < b")]


def test_main_text_is_whole():
    long, more = text(31, 60), text(32, 60)
    short = "<ul><li>ba</li><li><a href='/'>ko</a></li><li>mi</li><li>ru</li><li>se</li></ul>"
    whole = "\n\n".join([long, "ba", "ko", "mi", "ru", "se", more])
    assert main_text(f"<body><div><p>{long}</p>{short}<p>{more}</p></div><ul><li><a href='/'>next</a></li></ul>") == whole
    assert main_text(f"<main><h1>Title</h1><article><p>{long}</p></article><p>End</p></main>") == f"Title\n\n{long}\n\nEnd"
    assert main_text(f"<article><p>{long}</p></article><article><p>{more}</p></article>") == f"{long}\n\n{more}"


def test_pages_without_an_article_element():
    long = text(36, 60)
    blocks = ["Title", "By Ann", "3 May", long, "Short end.", "Bye."]
    plain = "".join(f"<p>{b}</p>" for b in blocks)
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>More</a></li></ul>"
    for page in (f"{menu}<div>{plain}</div>{menu}", f"{menu}{plain}{menu}", f"<article><header><h1>Title</h1></header>{plain[12:]}</article>"):
        assert main_text(f"<body><header>Site</header>{page}<footer>imprint</footer></body>") == "\n\n".join(blocks)


def test_broken_page_ends_soon():
    started = time.monotonic()
    assert main_text("<p>ba ko</p>" + "<script " * 600_000) == "ba ko"
    assert time.monotonic() - started < 5


def test_layout_labels_keep_the_article():
    long, side = text(33, 80), text(34, 30)
    for label in ("content has-sidebar", "no-comments", "with-sidebar"):
        for inner in (f"<p>{long}</p>", f"<article><p>{long}</p></article>"):
            page = f"<body><div class='{label}'>{inner}<div class='sidebar'><p>{side}</p></div></div><footer>imprint</footer>"
            assert main_text(page) == long
    assert main_text(f"<form id='page'><p>{long}</p></form>") == long


def test_unclosed_elements_keep_the_text():
    long = text(35, 60)
    assert main_text(f"<html><head><meta charset='utf-8'><title>t</title><body><p>{long}</p>") == long
    for tag in ("<svg/>", "<svg width='1'/>", "<iframe src='x'>", "<select>", "<button>", "<object>"):
        assert main_text(f"<body>{tag}<p>{long}</p>") == long
    assert main_text(f"<button><p>{long}</p><button>x</button>") == long
    assert main_text(f"<p>{long}</p><script>var a = 1") == long


def test_url_rules(spark):
    urls = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://x.net/": ("x.net", "/", "net/", "block"),
        "http://x.net?a/b": ("x.net", "", None, None), "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None), "ftp://b.org/fr/ü": ("b.org", "/fr/ü", "org/fr/", "allow"),
        "nothing": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for row in judge(pages).collect():
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert judge(pages.limit(0)).isEmpty()


def test_pipeline(spark, tmp_path, docs):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text(3, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids and not ids & {2, 3, 4, 5, 6, 8, 10, 11}
