"""Toxic texts, also where their words are disguised.

Disguises are undone as a noisy channel: a word with digits or signs for letters, stretched letters or blanks
between them becomes a lattice of the letters that it may stand for, and a Viterbi search takes the path that a
character language model of the corpus finds likeliest. The restored text is scored by logistic regression
on character n-grams, fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Labelled documents used for fitting, at most, of each label.
SAMPLE = 4000
# Score from which a document counts as toxic.
TOXIC = 0.3

# What a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
# The prices of reading a sign as a letter or as a blank, as negative logarithms.
LETTER, GAP = 1.0, 4.0
SPACED = re.compile(r"\S(?: \S){2,}(?!\S)")
EDGE = re.compile(r"^[^\w@$|+€*]+|(?:[^\w@$|+€*]|([@$|+€*])\1\1+)+$")

# Character classes of the language model: blank, a-z, the letters U+00DF to U+00FF, all others.
CLASSES = 60
OTHER = CLASSES - 1
CLASS_OF = np.zeros(257, np.int64)
CLASS_OF[97:123] = np.arange(1, 27)
CLASS_OF[0xDF:0x100] = np.arange(27, 60) - (np.arange(27, 60) == OTHER)
CLASS_OF[256] = OTHER

BLANK, SIGN = np.zeros(257, bool), np.zeros(257, bool)
BLANK[[32, *range(9, 14)]] = True
SIGN[[ord(c) for c in "._-" + "".join(STANDS_FOR) if ord(c) < 256]] = True

# Hash buckets of the n-grams of 4 to 6 characters, and how many of them the regression uses.
BUCKET_BITS = 20
FEATURES = 500
FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def trigram_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each sequence of three character classes occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                kinds = CLASS_OF[np.minimum(code_points(f"  {(text.as_py() or '').lower()} "), 256)]
                codes = (kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]
                if len(codes) > len(total):
                    total += np.bincount(codes, minlength=len(total))
                else:
                    np.add.at(total, codes, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])

    # At most one row for each sequence of classes.
    rows = docs.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(CLASSES**3)
    for code, n in rows:
        total[code] = n
    return total.reshape((CLASSES,) * 3)


class Restorer:
    """Undoes disguises with a character language model."""

    REMEMBERED = 100_000

    def __init__(self, counts: np.ndarray):
        pairs, single = counts.sum(0), counts.sum((0, 1))
        share = lambda n, axis: n / np.maximum(n.sum(axis, keepdims=True), 1)
        chance = 0.7 * share(counts, 2) + 0.25 * share(pairs, 1) + 0.04 * share(single, 0) + 0.01 / CLASSES
        self.cost = (-np.log(chance)).astype(np.float32)
        self.words: dict[str, str] = {}

    def readings(self, word: str) -> Iterator[list[tuple[str, float]]]:
        """For each stretch of equal characters what it may stand for, with the price."""
        for char, run in groupby(word):
            n = len(list(run))
            counts = (n,) if n < 3 else (1, 2)
            if char in STANDS_FOR:
                yield [(letter * k, LETTER) for letter in STANDS_FOR[char] for k in counts] + [(" ", GAP)]
            elif char.isalpha():
                yield [(char * k, 0.0) for k in counts]
            else:
                yield [("", 0.0), (" ", GAP / 2)]

    def restore(self, word: str) -> str:
        """The likeliest reading of a disguised word; it may hold blanks."""
        paths = {(0, 0): (0.0, None)}
        for options in self.readings(word):
            reached: dict[tuple[int, int], tuple] = {}
            for state, (cost, path) in paths.items():
                for letters, price in options:
                    (a, b), total = state, cost + price
                    for letter in letters:
                        c = int(CLASS_OF[min(ord(letter), 256)])
                        if b or c:
                            total += float(self.cost[a, b, c])
                            a, b = b, c
                    if (a, b) not in reached or total < reached[a, b][0]:
                        reached[a, b] = total, (path, letters)
            paths = reached
        _, path = min(((cost + float(self.cost[a, b, 0]), path) for (a, b), (cost, path) in paths.items()), key=lambda p: p[0])
        letters = []
        while path:
            path, part = path
            letters.append(part)
        return "".join(reversed(letters))

    def plain(self, word: str) -> str:
        word = EDGE.sub("", word)
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= self.REMEMBERED:
                self.words.clear()
            found = self.words[word] = self.restore(word) if any(map(str.isalpha, word)) else word
        return found

    def __call__(self, text: str | None) -> str:
        """The text in lower case with all disguises undone."""
        text = (text or "").lower()
        points = np.minimum(code_points(f" {text}     "), 256)
        letter, blank, sign = CLASS_OF[points] > 0, BLANK[points], SIGN[points]
        same = points[1:] == points[:-1]
        odd = (sign[:-5] & letter[1:-4]) | (same[:-4] & same[1:-3] & letter[:-5])
        # A single character between blanks, and another one after it.
        single = blank[:-2] & ~blank[1:-1] & blank[2:]
        odd[1:] |= single[:-4] & single[2:-2]
        found = np.flatnonzero(odd) - 1
        if not len(found):
            return text
        edges = np.flatnonzero(blank) - 1
        after = np.searchsorted(edges, found)
        pieces, done = [], 0
        for start, end in zip((edges[after - 1] + 1).tolist(), edges[after].tolist(), strict=True):
            if start >= done:
                spaced = SPACED.match(text, start)
                end = spaced.end() if spaced else end
                pieces += text[done:start], self.plain(text[start:end])
                done = end
        return "".join(pieces) + text[done:]


def buckets(text: str) -> np.ndarray:
    """Hash buckets of all n-grams of a text."""
    points = code_points(f" {text} ")
    if len(points) < 6:
        points = np.append(points, np.full(6 - len(points), 32, np.uint32))
    two = points[:-1] * FACTORS[0] + points[1:]
    four = two[:-2] * FACTORS[1] + two[2:]
    grams = four, four[:-1] * FACTORS[2] + points[4:], four[:-2] * FACTORS[3] + two[4:]
    return np.concatenate([(g ^ (g >> np.uint32(15))) * FACTORS[0] >> np.uint32(32 - BUCKET_BITS) for g in grams])


class Scorer:
    """Logistic regression on the n-grams that tell toxic from other texts best."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray):
        self.slots, self.weights = slots, weights

    def features(self, found: np.ndarray) -> np.ndarray:
        """log(1 + count) of each chosen n-gram, the logarithm of the length, and 1."""
        slots = self.slots[found]
        counts = np.bincount(slots[slots > 0], minlength=FEATURES + 1)[1:]
        return np.concatenate((np.log1p(counts), [np.log(len(found)), 1.0]))

    def __call__(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(buckets(text)) @ self.weights, -30, 30))))

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Scorer:
        """Fit on texts of both kinds; ``weight`` says how many documents each one stands for."""
        found = [buckets(text) for text in texts]
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for grams, kind in zip(found, toxic, strict=True):
            seen[int(kind), np.unique(grams)] += 1
        sizes = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
        shares, total = seen / sizes[:, None], seen.sum(0) / sizes.sum()
        apart = np.abs(shares[1] - shares[0]) / np.sqrt(total * (1 - total) + 1 / sizes.sum())
        slots = np.zeros(1 << BUCKET_BITS, np.int16)
        slots[np.argsort(-apart, kind="stable")[:FEATURES]] = np.arange(1, FEATURES + 1)
        scorer = cls(slots, np.zeros(FEATURES + 2))
        rows = np.array([scorer.features(grams) for grams in found])
        weight = weight / weight.mean()
        # Newton's method with a ridge, which leaves the constant alone.
        ridge = np.diag(np.append(np.ones(FEATURES + 1), 1e-6))
        for _ in range(12):
            chance = 1 / (1 + np.exp(-np.clip(rows @ scorer.weights, -30, 30)))
            slope = rows.T @ (weight * (toxic - chance)) - ridge @ scorer.weights
            scorer.weights = scorer.weights + np.linalg.solve((rows.T * (weight * chance * (1 - chance))) @ rows + ridge, slope)
        return scorer


def fit_scorer(texts: DataFrame, restorer) -> Scorer:
    """Fit on ``text, toxic, weight`` in one task; the sample is bounded."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["toxic"], restorer.value(r["text"]), r["weight"]) for b in batches for r in b.to_pylist())
        kinds, plain, weights = zip(*rows, strict=True) if rows else ((), (), ())
        if len(set(kinds)) == 2:
            scorer = Scorer.fit(list(plain), np.array(kinds, float), np.array(weights, float))
            yield pa.RecordBatch.from_arrays([pa.array([scorer.slots.tobytes()]), pa.array([scorer.weights.tobytes()])], ["slots", "weights"])

    # The exchange leaves the search for the sample to many tasks; only what was chosen meets in one.
    fitted = texts.repartition(1).mapInArrow(fit, "slots binary, weights binary").first()
    if fitted:
        return Scorer(np.frombuffer(fitted.slots, np.int16), np.frombuffer(fitted.weights))
    # Nothing was learned, so nothing counts as toxic: the constant alone keeps scores at practically 0.
    return Scorer(np.zeros(1 << BUCKET_BITS, np.int16), np.append(np.zeros(FEATURES + 1), -30.0))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, threshold: float = TOXIC, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents' columns with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` has ids in its first column and 0 or 1 in its second; of each label the ``SAMPLE`` rows
    with the smallest hash of the id are used, and rows with NULLs are not. NULL counts as an empty text. Repeated
    rows have equal scores, and columns called ``score`` or ``predicted`` are replaced. If the labels are
    not of both kinds, nothing can be learned, and all scores are practically 0. An empty table gives no rows.
    """
    spark = docs.sparkSession
    restorer = spark.sparkContext.broadcast(Restorer(trigram_counts(docs, text_col)))
    known = labels.toDF("known_id", "toxic").dropna().distinct()
    order = F.xxhash64("known_id")
    sizes = known.groupBy("toxic").agg((F.count("*") / F.least(F.count("*"), F.lit(SAMPLE))).alias("weight"))
    parts = [known.filter(F.col("toxic") == kind).orderBy(order, "known_id").limit(SAMPLE) for kind in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]).join(F.broadcast(sizes), "toxic"))
    sample = docs.select(F.col(id_col).alias("known_id"), F.col(text_col).alias("text")).join(chosen, "known_id")
    scorer = spark.sparkContext.broadcast(fit_scorer(sample.select("text", "toxic", "weight"), restorer))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((scorer.value(restorer.value(t.as_py())) for t in texts), pa.float64())

    return docs.withColumn("score", score(text_col)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
