"""Byte-pair encoding by one pass over each word, with exact ids and without replaying merges.

Every prefix of a word ends in one certain token, whatever follows it. An automaton over the
vocabulary finds the tokens that end at each position; the one that fits the last token of the
prefix before it is kept. Following these tokens back from the word's end gives its ids, in time
that grows with the word's length and not with the number of merges.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackspark.llm.text import slices_by_bytes, text_bytes
from trackspark.sources.workers import ship_package

#: Added to the last byte of a word where the vocabulary marks word ends.
WORD_END, SYMBOLS = 256, 512
#: Above every token id, to write two ids as one number.
TOKENS = 1 << 24
#: Results a worker remembers of each kind, and the length from which words are not remembered.
REMEMBERED, LONG = 1 << 18, 64
NEVER = 1 << 40


class Memo(dict):
    """Remembers results of a function, but for long words; starts afresh when full."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if isinstance(key, int) or len(key) < LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others take the letters from U+0100 on in turn."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Reads bytes one by one and knows all tokens that end at the present one, longest first.

    A state is the longest run of last bytes that some token starts with.
    """

    def __init__(self, tokens: dict[int, list[int]]) -> None:
        self.child: dict[int, int] = {}
        self.shorter, self.ends = [0], [()]
        own = {}
        for token, symbols in tokens.items():
            state = 0
            for s in symbols:
                state = self.child.setdefault(state * SYMBOLS + s, len(self.child) + 1)
            own[state] = (token,)
        self.step = Memo(self._step)
        level = [(0, k % SYMBOLS, v) for k, v in self.child.items() if k < SYMBOLS]
        below: dict[int, list[tuple[int, int]]] = {}
        for k, v in self.child.items():
            below.setdefault(k // SYMBOLS, []).append((k % SYMBOLS, v))
        self.shorter, self.ends = [0] * (len(self.child) + 1), [()] * (len(self.child) + 1)
        while level:
            for parent, s, state in level:
                self.shorter[state] = self._step(self.shorter[parent] * SYMBOLS + s) if parent else 0
                self.ends[state] = own.get(state, ()) + self.ends[self.shorter[state]]
            level = [(state, s, v) for _, _, state in level for s, v in below.get(state, ())]

    def _step(self, key: int) -> int:
        """The state after state ``key // SYMBOLS`` reads symbol ``key % SYMBOLS``."""
        state, s = divmod(key, SYMBOLS)
        while state and state * SYMBOLS + s not in self.child:
            state = self.shorter[state]
        return self.child.get(state * SYMBOLS + s, 0)


class Codec:
    """Encodes and decodes as the tokenizers library does with a byte-level BPE file.

    The library's own normaliser and splitting rule are used as the file states them. Unknown
    tokens, dropout, prefixes within words and added tokens that match loosely are refused.
    """

    def __init__(self, file: str) -> None:
        spec = json.loads(file)
        model, added = spec["model"], spec["added_tokens"]
        refused = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(k) for k in refused):
            raise ValueError("only byte-level BPE without unknown tokens, dropout and inner prefixes is supported")
        if any(a[k] for a in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must match literally")
        library = Tokenizer.from_str(file)
        self.normal = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.byte = _byte_letters()
        self.suffix = model.get("end_of_word_suffix") or ""
        self._read_merges(model["vocab"], model["merges"])
        self.added = {a["content"].encode(): array("I", [a["id"]]).tobytes() for a in added}
        found = sorted(self.added, key=len, reverse=True)
        self.added_at = regex.compile(b"(" + (b"|".join(map(regex.escape, found)) or b"(?!)") + b")")
        self._read_decoder(spec.get("decoder"), model["vocab"], added)
        self.latin = self._latin_rule(spec)
        self.pieces, self.units = Memo(self._piece), Memo(self._unit)
        # Where white space only parts words, a text is looked up word by word.
        self.by_word = self._split(b"a \n b's 1") == [p for w in (b"a", b"b's", b"1") for p in self._split(w)]

    def _read_merges(self, vocab: dict[str, int], merges: list) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        made = {a + b for a, b in pairs}
        if len(made) != len(pairs):
            raise ValueError("two merges make the same token")
        symbols: dict[int, list[int]] = {}
        for name, i in vocab.items():
            if name not in made and name[0] in self.byte:
                ends = self.suffix and name[1:] == self.suffix
                if ends or len(name) == 1:
                    symbols[i] = [self.byte[name[0]] + (WORD_END if ends else 0)]
        if len(symbols) < (SYMBOLS if self.suffix else 256):
            raise ValueError("the vocabulary lacks some bytes")
        size = max(vocab.values()) + 1
        #: When a token is made (bytes: before all merges), of which two, and the merge of two tokens.
        self.made, self.first, self.second, self.merge = [-1] * size, [0] * size, [0] * size, {}
        whole = dict(symbols)
        for when, (a, b) in enumerate(pairs):
            i, j, k = vocab[a], vocab[b], vocab[a + b]
            symbols[k] = symbols[i] + symbols[j]
            self.made[k], self.first[k], self.second[k], self.merge[i, j] = when, i, j, when
        for when, (a, b) in enumerate(pairs):
            # A token that its own text never yields cannot occur.
            i, j, k = vocab[a], vocab[b], vocab[a + b]
            if i in whole and j in whole and self._fit(i, j, when):
                whole[k] = symbols[k]
        self.length = [len(symbols.get(k, ())) for k in range(size)]
        self.automaton = TokenAutomaton(whole)
        self.fits = Memo(lambda pair: self._fit(pair // TOKENS, pair % TOKENS))

    def _read_decoder(self, decoder: dict | None, vocab: dict[str, int], added: list[dict]) -> None:
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"decoder {decoder['type']} is not supported")
        self.between = b"" if decoder else b" "
        literal = {a["id"]: a["content"].encode() for a in added}
        self.text = {i: bytes(map(self.byte.__getitem__, n)) if decoder and i not in literal else n.encode() for n, i in vocab.items()} | literal

    def _latin_rule(self, spec: dict) -> regex.Pattern | None:
        """The file's splitting pattern, if its whole rule is to lower-case and then split by it.

        Below U+0250, where composing characters changes nothing and classes of letters are
        settled, Python can then stand in for the library, which is slow on single words.
        """
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", ())]
        cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", ())
        if (steps == ["NFC", "Replace", "Lowercase"] and spec["normalizer"]["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
                and [c["type"] for c in cuts] == ["Split", "ByteLevel"] and cuts[0]["invert"] and cuts[0]["behavior"] == "Removed"
                and not cuts[1]["use_regex"] and not cuts[1]["add_prefix_space"]):
            return regex.compile(cuts[0]["pattern"]["Regex"])
        return None

    def _fit(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether the text of token ``a`` followed by that of ``b`` keeps these two tokens.

        Goes back through the merges that made both, latest first, and looks for a merge across
        their border that would have come earlier (of like merges the left one comes first).
        """
        a_gone = b_gone = before
        while True:
            across = self.merge.get((a, b), NEVER)
            if across < a_gone and across <= b_gone and across < before:
                return False
            if self.made[a] < 0 and self.made[b] < 0:
                return True
            if self.made[a] > self.made[b]:
                a_gone, a = self.made[a], self.second[a]
            else:
                b_gone, b = self.made[b], self.first[b]

    def _piece(self, piece: bytes) -> bytes:
        """The packed ids of one piece of text."""
        symbols = list(piece)
        if self.suffix:
            symbols[-1] += WORD_END
        step, ends, fits, length = self.automaton.step, self.automaton.ends, self.fits, self.length
        #: The last token of every prefix, by the prefix's length.
        last, state = [0], 0
        for at, symbol in enumerate(symbols, 1):
            state = step[state * SYMBOLS + symbol]
            for token in ends[state]:
                size = length[token]
                if size == at or fits[last[at - size] * TOKENS + token]:
                    last.append(token)
                    break
        ids, at = array("I"), len(symbols)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        ids.reverse()
        return ids.tobytes()

    def _split(self, text: bytes) -> list[bytes]:
        plain = text.decode("utf-8", "replace")
        if self.latin and max(plain) < "\u0250":
            return [p.encode() for p in self.latin.findall(plain.lower())]
        return [bytes(map(self.byte.__getitem__, p)) for p, _ in self.split(self.normal(plain))]

    def _unit(self, text: bytes) -> bytes:
        return b"".join(self.added[p] if i % 2 else b"".join(map(self.pieces.__getitem__, self._split(p)))
                        for i, p in enumerate(self.added_at.split(text)) if p)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.units.__getitem__, text.split())) if self.by_word else self._unit(text)

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for."""
        return self.between.join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(file: str) -> Codec:
    """The codec of a file's content, built once per process."""
    return Codec(file)


def _shared_file(docs: DataFrame, path: str | None) -> Broadcast:
    ship_package(docs.sparkSession)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_bpe(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, token_ids`` per row of ``docs``: ids packed as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizers JSON file, by default ``word_bpe_49k.json`` in the folder of the
    variable ``TOKENIZER_DIR``. No special tokens are added; those written in a text count. Null
    and empty texts have no tokens; repeated rows stay; other columns are left out.
    """
    file, rows = _shared_file(docs, path), text_bytes(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(file.value)
        for part in slices_by_bytes(batches, "text"):
            ids = [codec.encode(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_bpe(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, token_ids, text`` of rows with packed ``token_ids``; null ids give an empty text."""
    file = _shared_file(encoded, path)
    rows = encoded.select("doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(file.value)
        for part in slices_by_bytes(batches, "token_ids"):
            texts = [codec.decode(i) for i in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary, text string")
