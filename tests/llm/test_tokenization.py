"""What the word encoder remembers between batches."""
import pyarrow as pa
from tokenizers import Tokenizer

from stockrank.llm import tokenization
from stockrank.llm.storage import small_batches


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(tokenization, "KNOWN_WORDS", 40)
    path = tokenization.tokenizer_file()
    encoder, plain = tokenization.ByteEncoder(path), Tokenizer.from_file(path)
    encoded, encode_words = [], encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: encoded.extend(" ".join(words).split()) or encode_words(words))
    # Made-up texts: "often" is in all but every fifth one, next to ten words that never come back.
    for i in range(60):
        text = " ".join(["", *[f"w{i}x{k}," for k in range(10)], *["often"] * (i % 5 > 0)])
        ids, counts = encoder.encode(pa.array([text, None, "last"]), 2)
        expected = [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in (text, "", "last")]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(e) for e in expected]
    assert encoded.count("often") == 1


def test_texts_travel_in_small_batches(spark):
    sizes = lambda: spark.range(0, 2500, 1, 1).mapInArrow(lambda batches: batches, "id long")
    count = lambda: sizes().mapInArrow(lambda bs: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in bs), "n long").collect()
    with small_batches(spark):
        assert max(r.n for r in count()) <= 1000
    assert max(r.n for r in count()) == 2500
