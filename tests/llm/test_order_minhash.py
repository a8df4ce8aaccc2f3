import hashlib
import random

from tallyline.llm.order_minhash import edit_fingerprints, fingerprint, likeness

SCHEMA = "doc_id long, text string, key string, slice int"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


def test_likeness_falls_with_edits_and_order():
    text = words(1, 800)
    half = len(text) // 2
    near = [likeness(fingerprint(text), fingerprint(text[:n] + words(2, 800)[n:len(text)])) for n in (len(text), 3500, 2500, 1000, 0)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and 0.1 < near[1] < 0.8 and near[-1] < 0.05
    # The same k-mers in another order are less alike.
    assert likeness(fingerprint(text), fingerprint(text[half:] + text[:half])) < 0.8
    # A repeated passage counts each time.
    assert likeness(fingerprint(text), fingerprint(text * 3)) < 0.7
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("ab")) == 0
    assert likeness(fingerprint("ab"), fingerprint("ab")) == 1


def test_rows_match_a_plain_statement(spark):
    texts = {i * 7: words(i, i % 50) for i in range(300)} | {5: None, 6: "", 8: "é😀ab", 9: "x", -4: "a" * 50_000}
    rows = edit_fingerprints(spark.createDataFrame([(i, t, "k", 1) for i, t in texts.items()], SCHEMA)).collect()
    ids = sorted(texts, reverse=True)
    assert sorted((r.doc_id for r in rows), reverse=True) == ids
    following = dict(zip(ids, ids[1:] + ids[:1], strict=True))
    for r in rows:
        text, after = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text).hex(), fingerprint(edited).hex())
        assert r.near_edited == likeness(fingerprint(text), fingerprint(edited))
        assert r.near_next == likeness(fingerprint(text), fingerprint(after))


def test_odd_tables(spark):
    assert edit_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
    one = edit_fingerprints(spark.createDataFrame([(None, "abcdef", None, None)], SCHEMA)).collect()
    assert [(r.doc_id, r.near_next, r.edited_sha256) for r in one] == [(None, 1.0, hashlib.sha256(b"abcdab").hexdigest())]
    assert edit_fingerprints(spark.createDataFrame([(1, "a", None, None)] * 3 + [(None, None, None, None)] * 2, SCHEMA)).count() == 5
