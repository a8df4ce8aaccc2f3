"""Secrets in text: known key shapes, and strings that look random.

Known shapes are found by pattern. Beyond them, every long unbroken string that mixes letters
and digits is a candidate: a window slides over it, the counts of its characters are updated as one
enters and one leaves, and the string is reported where the Shannon entropy of the window is as high as
random text of that character class has it. Strings on the allow-list are left alone.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which they are listed where spans begin together.
KINDS = ("assign", "access", "hex", "entropy")

# A name that announces a secret, an assignment sign and the value (6 characters at least).
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Characters a random string may have, and whole runs of at least 20 of them with a digit and a letter.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)
WINDOW = 20
# Entropy in bits from which a window of that character class counts as random.
HEX_BITS = 3.1
MIXED_BITS = 3.8

# Harmless strings that look random: UUIDs and paths of words. No repeat gives anything back, so long strings don't overflow the stack.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^/?(?:[a-z]+[0-9]*[/_-])++[a-z]*[0-9]*$",
)
# What makes the random-looking part of a string harmless: placeholders and counted-up alphabets.
MADE_UP = r"(?i)example|sample|placeholder|dummy|xxxx|0123456789|abcdefghij"


SPANS = "array<struct<start:int,kind:int,end:int>>"


def whole(match: Column) -> Column:
    """The part of a match that is reported: all of it."""
    return F.struct(F.lit(0).alias("first"), F.length(match).alias("last"))


def match_spans(text: Column, pattern: str, kind: str, part=whole) -> Column:
    """Spans of all matches, leftmost first, as structs (start, kind, end) in code points.

    The pieces between the matches give the positions: a match starts after all that precedes it.
    ``part`` maps a matched string to what of it is reported, as (first, last), or NULL for nothing.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pieces = F.zip_with(
        gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("length"), part(m).alias("part"))
    )
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        span = F.struct(
            (begin + piece["part"]["first"]).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (begin + piece["part"]["last"]).alias("end"),
        )
        spans = F.when(piece["part"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span))
        return F.struct((begin + piece["length"]).alias("at"), spans.cast(SPANS).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def assigned_value(match: Column) -> Column:
    """An assignment counts if its value is long enough."""
    return F.when(F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGN_VALUE, whole(match))


def random_part(match: Column) -> Column:
    """The part of a string that windows of high entropy cover, or NULL.

    With counts c of the characters in a window of w, the entropy is log2 w - sum(c log2 c) / w. Only
    the terms of the characters that enter and leave change from one window to the next.
    """
    chars = F.split(match, "")
    bits = F.when(match.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        enters = F.instr(F.lit(ALPHABET), F.get(chars, i)) - 1
        leaves = F.when(i >= WINDOW, F.instr(F.lit(ALPHABET), F.get(chars, i - WINDOW)) - 1).otherwise(-1)
        more, fewer = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], leaves), F.lit(0))
        change = term(more + 1) - term(more) + term(fewer - 1) - term(fewer)
        return F.struct(
            F.transform(
                state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int")
            ).alias("counts"),
            (state["sum"] + F.when(enters == leaves, 0.0).otherwise(change)).alias("sum"),
        )

    # The running sums, one a character; a window ends at each from the WINDOW-th on.
    empty = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"))
    start = F.struct(empty.alias("window"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def judge(state: Column, i: Column) -> Column:
        def judged(window: Column) -> Column:
            high = (i >= WINDOW - 1) & (math.log2(WINDOW) - window["sum"] / WINDOW >= bits)
            return F.struct(
                window.alias("window"),
                F.coalesce(state["first"], F.when(high, i - WINDOW + 1)).alias("first"),
                F.when(high, i + 1).otherwise(state["last"]).alias("last"),
            )

        # A lambda argument holds the new window, so that it is computed once.
        return F.get(F.transform(F.array(step(state["window"], i)), judged), F.lit(0))

    covered = F.aggregate(
        F.sequence(F.lit(0), F.length(match) - 1), start, judge, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"))
    )
    harmless = reduce(or_, (match.rlike(allowed) for allowed in ALLOWED))
    made_up = lambda c: F.substring(match, c["first"] + 1, c["last"] - c["first"]).rlike(MADE_UP)
    return F.when(~harmless, F.get(F.filter(F.array(covered), lambda c: c["first"].isNotNull() & ~made_up(c)), F.lit(0)))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secret_spans``: all spans of a text that hold secrets, by start, then kind.

    Each span is (start, kind, end) with ``kind`` an index into ``KINDS`` and offsets in code points,
    the end exclusive. An entropy span within another span is left out. NULL and empty texts have no
    spans. Rows and other columns stay; a column already called ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(
        match_spans(text, ASSIGN, "assign", assigned_value), match_spans(text, ACCESS, "access"), match_spans(text, HEX, "hex")
    )
    random = match_spans(text, CANDIDATE, "entropy", random_part)
    both = F.struct(known.alias("known"), random.alias("random"))
    return docs.withColumn("secret_spans", both).withColumn(
        "secret_spans",
        F.array_sort(
            F.concat(
                F.col("secret_spans.known"),
                F.filter(
                    F.col("secret_spans.random"),
                    lambda r: ~F.exists(
                        F.col("secret_spans.known"), lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"])
                    ),
                ),
            )
        ),
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with ``mask`` in place of each stretch that the sorted ``spans`` cover; NULL stays NULL."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(state: Column, span: Column) -> Column:
        clear = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        pieces = F.when(span["start"] >= state["at"], F.concat(state["pieces"], clear)).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), pieces.alias("pieces"))

    masked = F.aggregate(
        spans, start, step, lambda s: F.concat(F.array_join(s["pieces"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the known kinds, a digest of their spans, and all spans as text."""
    known = F.filter("secret_spans", lambda s: s["kind"] != KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return scan_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )
