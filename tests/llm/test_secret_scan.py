import hashlib
import math
import random
import re
import string

from pyspark.sql import functions as F

from tallyline.llm import secret_scan as s

SCHEMA = "doc_id long, text string, secret_spans string, start int"


def brute_force(text):
    """Spans of the known kinds as Python's regular expressions find them."""
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|token|api_?key|API_KEY|Token)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{s.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_known_kinds_match_brute_force(spark):
    # Made-up credentials, joined at random.
    parts = ["password", "Token", "API_KEY", "secret", "=", ": ", '"', "'", " ", "\n", "é😀", "abc", "abcdef", "x" * 9,
             "AKIA", "AKIA" + "Q7" * 8, "0a1b2c3d" * 3, "9f" * 11, ".", "-", "token=token: abcdefg"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(300)] + [None, "", "abcdef token='x'" * 3000]
    rows = s.secret_report(spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute_force(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x and "entropy" not in x] == [x for x in want.split(",") if x]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(k) for k in s.KINDS[:3])


def entropy_part(text, bits):
    """First and last offset covered by windows of high entropy, each window counted anew."""
    high = []
    for i in range(len(text) - s.WINDOW + 1):
        w = text[i : i + s.WINDOW]
        if -sum(w.count(c) / s.WINDOW * math.log2(w.count(c) / s.WINDOW) for c in set(w)) >= bits - 1e-12:
            high.append(i)
    return (high[0], high[-1] + s.WINDOW) if high else None


def test_incremental_entropy_matches_counting_anew(spark):
    pick = random.Random(8)
    texts = ["a1" * 12 + "".join(pick.choices(string.ascii_letters + string.digits, k=pick.randint(5, 60))) + "b2" * pick.randint(0, 20)
             for _ in range(60)]
    texts = [t for t in texts if not any(re.search(a, t) for a in s.ALLOWED)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", s.random_part(F.col("t")).alias("p"))
    for r in df.collect():
        assert (tuple(r.p) if r.p else None) == entropy_part(r.t, s.MIXED_BITS)


def test_random_strings_are_found_and_allowed_ones_left(spark):
    # A made-up key, a UUID, a placeholder and ordinary words.
    key = "Zk3v9QpLx7RtB2mWc8YhN4sD"
    texts = [f"use {key} now", "id 3f2b8c1d-9a7e-4f6b-8d2c-1e5a9b7c3d4f.", f"EXAMPLE{key}", "antidisestablishmentarianism 12345"]
    rows = s.secret_report(spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["entropy:4:28", "", "", ""]


def test_redaction_masks_overlapping_spans_once(spark):
    # Made-up credentials.
    texts = ["é token=" + "0a1b2c3d" * 4 + " end", "nothing here", None, ""]
    df = s.scan_secrets(spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], SCHEMA))
    rows = df.orderBy("doc_id").select(s.redact(F.col("text"), F.col("secret_spans"))).collect()
    assert [r[0] for r in rows] == ["é [SECRET] end", "nothing here", None, ""]


def test_empty_table(spark):
    assert s.secret_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_paths_of_words_and_keys_beside_a_placeholder(spark):
    # Made-up strings; the key is random and belongs to nobody.
    key = "q7Zr2LmX9vTb4KwN8sYd3HfJ6gPc1RtU"
    texts = ["a1-" * 30_000, f"/sample/path/to/some/more/words/{key}", "EXAMPLE0123456789abcdefghij0KEYx7", f"x {key} y", f"x {key} y", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.n_entropy for r in s.secret_report(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 1, 4: 1, 5: 0}
