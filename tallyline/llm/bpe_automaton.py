"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens: its paths are exactly the token sequences that the merges produce. It
is compiled merge by merge. A merge of u and v gets a gadget: the state that u leads to loses its
arc v, so that u and v no longer stand side by side, and wherever an arc u could be followed by v, an
arc uv is added that ends where v ended. A word has one path; its arcs are its tokens, and their labels
spell the word again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# How byte-level tokenizers cut text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = 1 << 60
# Encoded words that a worker remembers, and as many that it has not met since. Longer words are not kept.
REMEMBERED = 250_000
LONG_WORD = 64


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """The packed ids of words, found once and remembered as long as they keep coming."""

    def __init__(self, path: Callable[[bytes], list[int]]):
        self.path, self.older = path, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word) or b"".join(i.to_bytes(4, "little") for i in self.path(word.encode()))
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class TokenAutomaton:
    """A deterministic automaton over the tokens of a list of merges.

    The state after a token depends on that token alone, so states are named by token ids. A state is
    kept as the gadgets that have shaped it: (x, step) says that it lost the arcs that x lost before that
    step. Likewise an arc is kept as (y, step): it exists where y had an arc at that step.
    """

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.ids, self.special = ids, special
        self.labels = {i: token for token, i in ids.items()} | {i: text.encode() for text, i in special.items()}
        # Beginnings of tokens, with the token where they are one and -1 where not.
        self.heads = {token[:n]: -1 for token in ids for n in range(1, len(token))} | ids
        self.gadgets: dict[tuple[int, int], int] = {}
        self.states = {i: ((i, NEVER),) for i in ids.values()}
        self.arcs = dict(self.states)
        for step, (left, right) in enumerate(merges):
            self.add_gadget(step, ids[left], ids[right], ids[left + right])
        self.table: dict[tuple[int, int], bool] = {}

    def add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        self.gadgets[left, right] = step
        self.states[merged] = ((merged, NEVER), (right, step), *self.states[right][1:])
        self.arcs[merged] = ((merged, NEVER), (left, step), *self.arcs[left][1:])

    def follows(self, state: int, token: int) -> bool:
        """Whether the state after one token has an arc for another; the answer goes into the table."""
        found = self.table[state, token] = not any(
            (step := self.gadgets.get((x, y), NEVER)) < before and step <= at
            for x, before in self.states[state]
            for y, at in self.arcs[token]
        )
        return found

    def path(self, word: bytes) -> list[int]:
        """The tokens along the only path that spells ``word``.

        Longer arcs are tried first. As every beginning of a word has one path, no position is
        reached twice, so the search takes linear time.
        """
        heads, table, size = self.heads, self.table, len(word)
        at, state, tokens, choices = 0, None, [], []
        while True:
            arcs = []
            for end in range(at + 1, size + 1):
                token = heads.get(word[at:end])
                if token is None:
                    break
                if token >= 0:
                    arcs.append((token, end))
            while True:
                while not arcs:
                    arcs = choices.pop()
                    tokens.pop()
                    state = tokens[-1] if tokens else None
                token, end = arcs.pop()
                if state is None or (table[state, token] if (state, token) in table else self.follows(state, token)):
                    break
            tokens.append(token)
            if end == size:
                return tokens
            choices.append(arcs)
            at, state = end, token

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self.path)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text; special tokens that it spells out become their ids."""
        pieces = regex.split(f"({'|'.join(map(regex.escape, self.special))})", text) if self.special else [text]
        return b"".join(
            self.special[piece].to_bytes(4, "little") if i % 2 else b"".join(map(self.words.__getitem__, WORDS.findall(piece)))
            for i, piece in enumerate(pieces)
        )

    def decode(self, packed: bytes) -> str:
        """The labels of the arcs one after another; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, memoryview(packed).cast("I"))).decode(errors="replace")


def load_automaton(path: str) -> TokenAutomaton:
    """Compile the merges of a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_letters()
    as_bytes = lambda token: bytes(letters[c] for c in token)
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ids = {as_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return TokenAutomaton(ids, [(as_bytes(a), as_bytes(b)) for a, b in merges], special)


def codec(spark: SparkSession, path: str | None = None) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (encode, decode) for a tokenizer file, by default byte_bpe_50k.json in TOKENIZER_DIR.

    ``encode`` maps a text to its token ids, packed as little-endian unsigned 32-bit integers, and ``decode``
    maps these back to text. NULL counts as empty. The driver reads the file and sends the automaton to
    the executors; its size is that of the vocabulary.
    """
    automaton = spark.sparkContext.broadcast(
        load_automaton(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((automaton.value.encode(t.as_py() or "") for t in texts), pa.binary())

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array((automaton.value.decode(i.as_py() or b"") for i in ids), pa.string())

    return encode, decode
