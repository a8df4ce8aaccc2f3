"""Alignment of the tokens of two tokenizers.

Both cut the same bytes, so their tokens are aligned where they end together. A text is divided at such a
shared cut near its middle, then each half likewise; what holds no shared cut is left as one group. A last
token of a group and its counterpart form a link. As their bytes end together, one of the two is the end of the
other, so the vocabularies alone bound the number of different links, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.bpe_automaton import byte_letters
from tallyline.plans.workspace import scratch_path

# How byte-level tokenizers cut text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer runs of white space overflow the stack of the faster of the two byte-level encoders.
LONG_BLANK = re.compile(r"\s{5000}")
# Characters of text that are aligned at a time.
SLICE_CHARS = 1_000_000

ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which tokens of A end where one of B does, found by dividing at shared cuts.

    The arrays hold the rising end offsets of all tokens; ``lasts`` are the places in A of ends known to be shared, the
    last one of all among them. All parts are divided in step. In each, ends are looked up around the middle, in a
    widening reach as long as none is shared, and the nearest shared one cuts the part in two.
    """
    cut = np.zeros(len(a_ends), bool)
    cut[lasts] = True
    # A part is open[i]: the ends from low up to, but not including, high; all beyond are decided.
    low, high = np.concatenate([[0], lasts[:-1] + 1]), lasts
    reach = np.ones(len(low), np.int64)
    while len(low := low[(some := high > low)]):
        high, reach = high[some], reach[some]
        middle = (low + high) // 2
        left, right = np.maximum(low, middle - reach), np.minimum(high, middle + reach)
        sizes = right - left
        tried = ranges(left, sizes)
        shared = b_ends[np.searchsorted(b_ends, a_ends[tried])] == a_ends[tried]
        away = tried - np.repeat(middle, sizes)
        far = len(a_ends) * 2
        # Nearest first; of two as near, the one to the right.
        nearest = np.minimum.reduceat(np.where(shared, 2 * np.abs(away) + (away < 0), far), np.cumsum(sizes) - sizes)
        found = nearest < far
        at = (middle + np.where(nearest % 2, -(nearest // 2), nearest // 2))[found]
        cut[at] = True
        wider = ~found & (sizes < high - low)
        low, high, reach = (
            np.concatenate([low[found], at + 1, low[wider]]),
            np.concatenate([at, high[found], high[wider]]),
            np.concatenate([np.ones(2 * len(at), np.int64), 4 * reach[wider]]),
        )
    return cut


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), which puts a space before every text."""

    def __init__(self, vocabulary: str, model: bytes):
        self.vocabulary, self.model = vocabulary, model

    def __reduce__(self):
        return TokenizerPair, (self.vocabulary, self.model)

    @cached_property
    def a_tokens(self) -> dict[bytes, int]:
        content, letters = json.loads(self.vocabulary), byte_letters()
        special = {t["content"] for t in content["added_tokens"]}
        return {bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}

    @cached_property
    def b_tokens(self) -> list[bytes]:
        pieces = self.pieces
        text = ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
        return [bytes([int(t[1:-1], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in text]

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("pair", pat_str=WORDS, mergeable_ranks=self.a_tokens, special_tokens={})

    @cached_property
    def steady(self) -> tokenizers.Tokenizer:
        found = tokenizers.Tokenizer.from_str(self.vocabulary)
        found.encode_special_tokens = True
        return found

    @cached_property
    def a_sizes(self) -> np.ndarray:
        sizes = np.zeros(max(self.a_tokens.values()) + 1, np.int64)
        sizes[list(self.a_tokens.values())] = [len(t) for t in self.a_tokens]
        return sizes

    @cached_property
    def b_sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.b_tokens])

    @cached_property
    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids as text, followed by the sign that stands after them: first within a group, then at its end."""
        ids = range(max(len(self.a_sizes), len(self.b_tokens)))
        return tuple(np.array([f"{i}{sign}" for sign in signs for i in ids], object) for signs in (",|", ",;"))

    @cached_property
    def possible_links(self) -> np.ndarray:
        """All pairs of which one token ends with the other, as sorted numbers ``a * (size of B) + b``."""
        b_ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.b_tokens):
            b_ids.setdefault(token, []).append(i)
        pairs = {(a, b) for t, a in self.a_tokens.items() for i in range(len(t)) for b in b_ids.get(t[i:], ())}
        pairs |= {(self.a_tokens[t[i:]], b) for t, ids in b_ids.items() for i in range(len(t)) if t[i:] in self.a_tokens for b in ids}
        return np.array(sorted(a * len(self.b_tokens) + b for a, b in pairs))

    def encode_a(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def align(self, texts: list[str]) -> tuple[list, ...]:
        """The columns ``ALIGNED`` for some texts."""
        a_lists, b_lists, used = [], [], []
        for i, (text, b) in enumerate(zip(texts, self.pieces.encode(texts, num_threads=1), strict=True)):
            # A keeps every byte, so only the bytes of B need a look.
            if text and b"".join(map(self.b_tokens.__getitem__, b)) == f" {text}".encode():
                used.append(i)
                a_lists.append(np.array(self.encode_a(f" {text}"), np.int32))
                b_lists.append(np.array(b, np.int32))
        columns = [[0] * len(texts), [0] * len(texts), [0] * len(texts), [""] * len(texts), [b""] * len(texts)]
        if not used:
            return columns
        a, b = np.concatenate(a_lists), np.concatenate(b_lists)
        a_stops, b_stops = np.cumsum([len(x) for x in a_lists]), np.cumsum([len(x) for x in b_lists])
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_cut = shared_cuts(a_ends, b_ends, a_stops - 1)
        a_last = np.flatnonzero(a_cut)
        b_last = np.searchsorted(b_ends, a_ends[a_last])
        b_cut = np.zeros(len(b), bool)
        b_cut[b_last] = True
        links = np.searchsorted(self.possible_links, a[a_last].astype(np.int64) * len(self.b_tokens) + b[b_last]).astype(np.int32)

        # Tokens of a group stand together, those of A first.
        a_labels, b_labels = self.labels
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[np.cumsum(a_cut) - a_cut]] = a_labels[a + a_cut * (len(a_labels) // 2)]
        parts[np.arange(len(b)) + (a_last + 1)[np.cumsum(b_cut) - b_cut]] = b_labels[b + b_cut * (len(b_labels) // 2)]
        begin = first = 0
        for i, stop, last, n_a, n_b in zip(used, a_stops + b_stops, np.searchsorted(a_last, a_stops), map(len, a_lists), map(len, b_lists), strict=True):
            row = n_a, n_b, int(last - first), "".join(parts[begin:stop].tolist())[:-1], links[first:last].tobytes()
            for column, value in zip(columns, row, strict=True):
                column[i] = value
            begin, first = stop, last
        return columns


def load_pair(folder: str | None = None) -> TokenizerPair:
    """byte_bpe_50k.json and piece_bpe_32k.model from a folder, by default TOKENIZER_DIR; only the driver reads them."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return TokenizerPair(a.read(), b.read())


def align_tokens(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of tokens of every document: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and of B, group by group. ``links`` packs a 32-bit number for each group, the
    place of its link in ``possible_links``. NULL and empty texts, and texts that B doesn't keep byte by byte,
    have no tokens. Repeated rows are aligned each; an empty table gives no rows; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(f.split()[0] for f in ALIGNED.split(", "))]
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        for batch in batches:
            slices = np.cumsum(batch["size"].to_numpy()) // SLICE_CHARS
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(slices)) + 1):
                rows = batch.slice(part[0] if len(part) else 0, len(part))
                columns = shared.value.align(rows["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("size"))
    return rows.mapInArrow(align, f"doc_id {dict(rows.dtypes)['doc_id']}, {ALIGNED}")


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often each possible link occurs in the whole corpus.

    Every task counts its own links first. What comes to the driver is bounded by the vocabularies.
    """
    size = len(pair.possible_links)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for links in batch["links"]:
                np.add.at(counts, np.frombuffer(links.as_buffer(), np.int32), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["link", "n"])

    counts = np.zeros(size, np.int64)
    rows = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["link"]] = rows["n"]
    return counts


def weigh_links(aligned: DataFrame, pair: TokenizerPair, counts: np.ndarray) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links that no other link of the same token of B outnumbers in the corpus, and
    ``count_sum`` adds up how often the links occur there.
    """
    b_ids = pair.possible_links % len(pair.b_tokens)
    most = np.zeros(len(pair.b_tokens), np.int64)
    np.maximum.at(most, b_ids, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[b_ids]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), np.int32) for x in batch["links"]]
            sums = [len(x) for x in links], [int(best[x].sum()) for x in links], [int(counts[x].sum()) for x in links]
            kept = [(n, batch[n]) for n in batch.schema.names if n != "links"]
            added = zip(("n_links", "n_best", "count_sum"), (pa.array(s, pa.int64()) for s in sums), strict=True)
            yield pa.RecordBatch.from_pydict(dict([*kept, *added]))

    kept = ", ".join(f"{n} {kind}" for n, kind in aligned.dtypes if n != "links")
    return aligned.mapInArrow(weigh, f"{kept}, n_links long, n_best long, count_sum long")


def alignment_report(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_a, n_b, n_groups, n_links, n_best, count_sum`` of every document and ``groups_sha256``, a digest of its groups."""
    spark, pair = docs.sparkSession, load_pair(folder)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = scratch_path(spark, "aligned")
    aligned = align_tokens(docs, pair, id_col, text_col).withColumn("groups_sha256", digest).drop("groups")
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    return weigh_links(aligned, pair, link_counts(aligned, pair))
