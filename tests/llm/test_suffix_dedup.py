import random
from collections import Counter

import pytest

from tallyline.llm import suffix_dedup
from tallyline.llm.suffix_dedup import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, gram string, low int"


def expected(rows):
    """Every string of the length is counted, and all bytes under repeated ones go."""
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((doc_id, len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return sorted(out, key=str)


def texts():
    pick = random.Random(11)
    letters = lambda n: "".join(pick.choices("abcdé ", k=n))
    passages = [letters(n) for n in (150, 190, 201, 260, 400, 900)]
    rows = [(i, letters(pick.randint(0, 300)) + "".join(p + letters(pick.choice((0, 1, 30))) for p in pick.sample(passages, 2)) + letters(90)) for i in range(120)]
    for i in range(200, 240):
        text = list(passages[5])
        for _ in range(pick.randint(1, 4)):
            text[pick.randrange(len(text))] = pick.choice("xyz")
        rows.append((i, "".join(text)))
    rows += [(300, "a" * 700), (301, "ab" * 300), (302, letters(199)), (303, letters(200)), (304, None), (305, ""), (None, passages[3])]
    return rows + rows[:2] + [(400, rows[3][1])]


@pytest.mark.parametrize("group", [5000, 12])
def test_bytes_match_a_count_of_all_strings(spark, monkeypatch, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    rows = texts()
    got = remove_repeats(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected(rows)


def test_a_common_phrase_in_different_surroundings_stays(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP", 3)
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    phrases = [letters(40) for _ in range(8)]
    rows = [(i, letters(80) + phrases[i % 8] + letters(80)) for i in range(300)]
    rows += [(i + 300, rows[0][1]) for i in range(5)] + [(i + 400, letters(9) + rows[1][1] + letters(9)) for i in range(5)]
    got = remove_repeats(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
