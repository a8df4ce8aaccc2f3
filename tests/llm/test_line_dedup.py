import random
from collections import Counter

from tallyline.llm.line_dedup import remove_passages, repeated_passages

SCHEMA = "doc_id long, text string, start int, digest string"
LONG = " ".join(f"word{i}" for i in range(60))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def test_later_occurrences_go_with_their_offsets(spark):
    docs = frame(spark, [(3, f"é one\n{LONG}\nend"), (1, f"{LONG.upper()}!\nfirst"), (2, f"short\nshort\n{LONG}\n{LONG}"), (4, None), (5, "")])
    repeats = repeated_passages(docs)
    got = sorted(map(tuple, repeats.collect()))
    n = len(LONG)
    first = (1, 0, n + 1, 1, 0, 4, True)
    assert got == [first, (2, 12, 12 + n, 1, 0, 4, False), (2, 13 + n, 13 + 2 * n, 1, 0, 4, False), (3, 6, 6 + n, 1, 0, 4, False)]
    texts = {r.doc_id: r.text for r in remove_passages(docs, repeats).collect()}
    assert texts == {1: f"{LONG.upper()}!\nfirst", 2: "short\nshort\n\n", 3: "é one\n\nend", 4: None, 5: ""}


def test_a_line_in_every_document_and_repeated_rows(spark):
    docs = frame(spark, [(i, f"{i}\n{LONG}") for i in range(500)] + [(0, f"0\n{LONG}")])
    got = repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in got if not r.kept) == list(range(1, 500))
    assert {(r.keep_id, r.keep_start, r.copies) for r in got} == {(0, 2, 501)}


def test_paragraphs_and_empty_table(spark):
    half = "\n".join([LONG[:200], LONG[200:]])
    docs = frame(spark, [(1, f"a\n\n{half}"), (2, f"{half}\n\nb")])
    assert [tuple(r)[:3] for r in repeated_passages(docs, separator="\n\n").filter("not kept").collect()] == [(2, 0, len(half))]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_lines_that_make_a_long_passage(spark):
    words = LONG.split()
    lines = [" ".join(words[i : i + 4]) for i in range(0, 60, 4)]
    passage, wrapped = "\n".join(lines), "\n".join([" ".join(words[:31]), " ".join(words[31:])])
    few = "\n".join(lines[:3])
    docs = frame(spark, [(1, f"one\n{passage}"), (2, f"{passage}\ntwo"), (3, f"three\n\n{wrapped}"), (4, wrapped), (5, f"{few}\nfive")])
    repeats = repeated_passages(docs)
    texts = {r.doc_id: r.text.strip() for r in remove_passages(docs, repeats).collect()}
    assert texts == {1: f"one\n{passage}", 2: "two", 3: f"three\n\n{wrapped}", 4: "", 5: f"{few}\nfive"}


def test_short_lines_go_only_where_they_are_widespread(spark):
    notice = "All rights are reserved by us"
    docs = frame(spark, [(i, f"text {i}\n{notice}\nThe {i // 2} end") for i in range(50)])
    assert repeated_passages(docs).count() == 0
    got = repeated_passages(docs, widespread=20).filter("not kept").collect()
    assert sorted((r.doc_id, r.end - r.start, r.keep_id) for r in got) == [(i, len(notice), 0) for i in range(1, 50)]


def test_same_as_a_plain_search_of_all_lines(spark):
    """Passages made up of few different lines, against a count of all lines and neighbours."""
    pick = random.Random(6)
    lines = [" ".join(pick.choices("one two three four five six".split(), k=pick.randint(1, 9))) for _ in range(12)]
    texts = [[pick.choice(lines) if pick.random() < 0.7 else f"own line {i} {k}" for k in range(pick.randint(1, 12))] for i in range(40)]
    texts.append(["word " * 30_000, "é" * 200_000])
    texts.append(texts[-1])
    once, pairs = Counter(), Counter()
    for text in texts:
        once.update(" ".join(x.split()) for x in text)
        pairs.update(tuple(" ".join(y.split()) for y in x) for x in zip(text, text[1:]))
    want = set()
    for i, text in enumerate(texts):
        plain = [" ".join(x.split()) for x in text]
        runs = [[]]
        for k, line in enumerate(plain):
            if runs[-1] and pairs[plain[k - 1], line] < 2:
                runs.append([])
            if once[line] < 2:
                runs.append([])
            else:
                runs[-1].append(k)
        for run in runs:
            if sum(len(plain[k].split()) for k in run) >= 15:
                want |= {(i, sum(map(len, text[:k])) + k) for k in run}
    docs = frame(spark, [(i, "\n".join(text)) for i, text in enumerate(texts)])
    got = repeated_passages(docs, least_words=15).filter("keep_start is not null").collect()
    # A text without blank lines is a paragraph of its own, too.
    found = {(r.doc_id, r.start) for r in got if "\n" not in "\n".join(texts[r.doc_id])[r.start : r.end]}
    assert found == want
    assert all(r.kept == ((r.doc_id, r.start) == (r.keep_id, r.keep_start)) for r in got)


def test_a_passage_within_longer_lines(spark):
    words = LONG.split()
    passage = f"{' '.join(words[:15])}. {' '.join(words[15:40])}! {' '.join(words[40:])}."
    docs = frame(spark, [(1, f"Own start of one. {passage} And an end"), (2, f"Another one that runs {passage} Other end")])
    texts = {r.doc_id: r.text for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert texts == {1: f"Own start of one. {passage} And an end", 2: f"Another one that runs {' '.join(words[:15])}. Other end"}
