"""Encoding whole batches of texts with a tokenizer file."""
from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Most words whose ids a Python worker remembers between batches.
KNOWN_WORDS = 600_000
#: White space as the byte-level tokenizer's split pattern knows it.
SPACES = r"[\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _runs(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that start at ``begin``, in a row."""
    at = np.repeat(begin - (np.cumsum(length) - length), length)
    at += np.arange(len(at))
    return values[at]


class WordEncoder:
    """Encodes lists of texts; remembers the ids of words it has seen.

    Where a tokenizer never joins a word with what stands before its space, a
    text's ids are those of its words in a row, and each distinct word needs
    encoding only once. Texts that match ``odd``, where that does not hold, are
    encoded whole.
    """

    #: Which texts to encode whole; None for all.
    odd: str | None = None
    #: Whether the tokens of every text spell it byte for byte.
    lossless = False
    #: Per id, its bytes, and whether they begin with a space.
    pieces: list[bytes]
    spaced: np.ndarray

    def __init__(self) -> None:
        self.spaced = np.array([p.startswith(b" ") for p in self.pieces])
        # The empty word has no ids; it stands where a text is encoded whole.
        self.known = pa.array([""])
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(2, np.int64)
        #: Per known word, how often it came up, halved whenever words are forgotten.
        self.uses = np.zeros(1, np.int32)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, encoded by itself."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word behind a space."""
        raise NotImplementedError

    def _forget(self) -> None:
        """Keep the empty word and the more frequent half of the others."""
        often = 1 + np.argsort(-self.uses[1:], kind="stable")[: KNOWN_WORDS // 2]
        kept = np.append(0, np.sort(often))
        begin, length = self.ends[kept], self.ends[kept + 1] - self.ends[kept]
        self.known, self.uses = self.known.take(pa.array(kept)), self.uses[kept] // 2
        self.ids, self.ends = _runs(self.ids, begin, length), np.append(0, np.cumsum(length))

    def _find(self, words: pa.StringArray) -> np.ndarray:
        """The place of each of the distinct ``words`` among the known ones, or -1."""
        # Known words are looked up among these, which are fewer, since a table of them is quicker to build.
        place = pc.index_in(self.known, value_set=words)
        slots = np.full(len(words), -1, np.int64)
        slots[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        return slots

    def _slots(self, words: pa.StringArray) -> np.ndarray:
        """Where the ids of " word" stand, for each of the distinct ``words``."""
        slots = self._find(words)
        if len(self.known) + np.count_nonzero(slots < 0) > KNOWN_WORDS:
            self._forget()
            slots = self._find(words)
        new = words.filter(pa.array(slots < 0))
        ids, lengths = [self.ids], [np.empty(0, np.int64)]
        for i in range(0, len(new), 2000):
            part = new[i : i + 2000].to_pylist()
            fresh = np.array(self.encode_words([" ".join(part)])[0], np.int32)
            begins = np.flatnonzero(self.spaced[fresh])
            if len(begins) == len(part):
                lengths.append(np.diff(np.append(begins, len(fresh))))
            else:
                alone = self.encode_words(part)
                lengths.append(np.array([len(a) for a in alone]))
                fresh = np.array([i for a in alone for i in a], np.int32)
            ids.append(fresh)
        slots[slots < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.uses = np.append(self.uses, np.zeros(len(new), np.int32))
        self.uses[slots] += 1
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(np.concatenate(lengths), dtype=np.int64)])
        self.ids = np.concatenate(ids)
        return slots

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by ``end_id`` if given, and the number of ids per text. Null is empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.odd) if self.odd else pa.array([True] * len(texts), pa.bool_())
        apart = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = pieces.flatten().dictionary_encode()
        slots = self._slots(words.dictionary.cast(pa.string()))
        # First words have no space before them; they and texts encoded whole stand behind the known words.
        counts = np.diff(pieces.offsets.to_numpy())
        first = np.cumsum(counts) - counts
        heads = pc.list_element(pieces, 0).to_pylist()
        for i in apart:
            heads[i] = texts[int(i)].as_py()
        heads = self.encode_texts(heads)
        head_lengths = np.array([len(h) for h in heads], np.int64)
        end = [] if end_id is None else [end_id]
        store = np.concatenate([self.ids, *[np.array(h, np.int32) for h in heads if h], np.array(end, np.int32)])

        slot = slots[words.indices.to_numpy()]
        begin, length = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        begin[first], length[first] = len(self.ids) + np.cumsum(head_lengths) - head_lengths, head_lengths
        last = np.cumsum(counts)
        begin, length = np.insert(begin, last, len(store) - 1), np.insert(length, last, len(end))
        per_text = np.add.reduceat(length, first + np.arange(len(first))) if len(first) else np.empty(0, np.int64)
        return _runs(store, begin, length), per_text


class ByteEncoder(WordEncoder):
    """A tokenizer in the JSON format of the ``tokenizers`` library.

    With ``plain``, the names of special tokens are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        split = self.tokenizer.pre_tokenizer
        kind = json.loads(split.__getstate__()) if split else {}
        if kind.get("type") == "ByteLevel" and not kind["add_prefix_space"] and kind["use_regex"] and not self.tokenizer.normalizer:
            self.lossless = True
            special = [] if plain else [rf"\Q{t.content}\E" for t in self.tokenizer.get_added_tokens_decoder().values()]
            self.odd = "|".join([f" {SPACES}", f"{SPACES} ", " $", *special])
        # Byte-level tokens show printable bytes as themselves and the others, in order, as letters from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        names = {i: t for t, i in self.tokenizer.get_vocab().items()}
        self.pieces = [bytes(byte[c] for c in names.get(i, "") if c in byte) for i in range(max(names) + 1)]
        super().__init__()

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return self.encode_texts([f" {w}" for w in words])


class PieceEncoder(WordEncoder):
    """A SentencePiece model that puts a space before each text."""

    odd = "  |^ | $|\u2581"

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [
            bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)
        ]
        super().__init__()

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    encode_words = encode_texts


@cache
def encoder(path: str, plain: bool = False) -> WordEncoder:
    """The worker's encoder for a tokenizer file: a SentencePiece ``.model`` or a JSON file."""
    return PieceEncoder(path) if path.endswith(".model") else ByteEncoder(path, plain)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
