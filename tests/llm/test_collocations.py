import random
import re
from collections import Counter

from tallyline.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def counted(docs, least, most):
    """The same result from a plain count of all phrases."""
    out = []
    for lang in {d[2] or "und" for d in docs}:
        n, f = 0, Counter()
        for text in (d[1] or "" for d in docs if (d[2] or "und") == lang):
            lower = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text)
            for piece in re.split(r"[.,;:!?\n-\r]", lower):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        rows = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in f.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def made_up(seed):
    """Texts made up for these tests, with blanks and breaks of all kinds."""
    pick = random.Random(seed)
    words = ["new", "York", "city", "É", "é", "the", "of", "a b", "(x)", "in"]
    weights = [9, 9, 5, 1, 1, 20, 15, 2, 2, 8]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\r\n", "!? ", " \x0b"]
    text = lambda k: "".join(w + pick.choice(gaps) for w in pick.choices(words, weights, k=k))
    docs = [(i, text(pick.randint(0, 60)), pick.choice(["en", "en", "fr", None]), 7, "x") for i in range(120)]
    return docs + [(1, None, "en", 7, "x"), (None, "", None, 7, "x"), (3, " . ", "es", 7, "x")] + docs[:9] + [(5, "one two " * 3000, "de", 7, "x")]


def test_same_as_a_plain_count(spark):
    docs = made_up(1)
    table = spark.createDataFrame(docs, SCHEMA).repartition(10)
    got = sorted(map(tuple, c.collocations(table, least=4, most=40).collect()))
    assert got == counted(docs, 4, 40)
    assert {r[0] for r in got} == {"en", "fr", "und", "de"}


def test_full_shards_are_closed_and_lose_no_word(monkeypatch):
    docs = made_up(2)
    batches = lambda: iter([c.pa.RecordBatch.from_pylist([{"lang": d[2] or "und", "text": d[1] or ""} for d in docs])])
    monkeypatch.setattr(c, "SHARD_WORDS", 50)
    monkeypatch.setattr(c, "SLICE_BYTES", 100)
    monkeypatch.setattr(c.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 1})())
    rows = [r for b in c.index_shards(batches()) for r in b.to_pylist()]
    assert len(rows) > 50 and len({r["shard"] for r in rows}) == len(rows)
    counts = Counter()
    for r in rows:
        counts.update({(r["lang"], w): s for w, s in zip(r["words"], r["sizes"], strict=True) if w != c.BREAK})
    plain = Counter()
    for d in docs:
        lower = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in d[1] or "")
        plain.update((d[2] or "und", w) for w in re.findall(r"[^ \t.,;:!?\n-\r]+", lower))
    assert counts == plain


def test_exact_beyond_64_bits_and_empty_tables(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert c.collocations(spark.createDataFrame([(1, None, None, 7, "x")], SCHEMA)).count() == 0
    large = 10**13
    assert spark.sql(f"select (cast(1000 * {large} as decimal(20, 0)) * cast({large} as decimal(18, 0))) div cast(3 * {large} as decimal(18, 0)) as x").first().x == 1000 * large // 3
