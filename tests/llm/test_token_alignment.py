import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from tallyline.llm import token_alignment as t
from tallyline.llm.bpe_automaton import byte_letters

SCHEMA = "doc_id long, text string, n_a long, links string"


def aligned_plainly(texts):
    """Groups and links by walking over the ends of all tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, out = byte_letters(), []
    for text in texts:
        whole = f" {text}".encode()
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        pieces = [b.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out.append(([], [], []))
            continue
        a_ends, b_ends = (list(np.cumsum([len(x) for x in xs])) for xs in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            m, n = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((a_ids[i:m], b_ids[j:n]))
            i, j = m, n
        out.append((a_ids, b_ids, groups))
    return out


def test_same_as_walking_over_all_ends(spark):
    pick = random.Random(4)
    parts = ["the ", "Ünïcode", "  ", "\n", "<|endoftext|>", "<s>", "</s>", "<0x41>", "123456", "été", "日本", "🎉", "'ll", "-", " a", "\t", "zq", "ſ", " "]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "a▁b", "same", "same", "word " * 2000, "\x00", " " * 6000 + "x", "日" * 700]
    docs = spark.createDataFrame([(i if i % 9 else None, text, 7, "x") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    want = aligned_plainly(texts)
    counts = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = []
    for i, (a_ids, b_ids, groups) in enumerate(want):
        line = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        digest = hashlib.sha256(line.encode()).hexdigest() if line else ""
        n_best = sum(counts[x] == best[x[1]] for x in links)
        expected.append((i if i % 9 else None, len(a_ids), len(b_ids), len(groups), digest, len(links), n_best, sum(counts[x] for x in links)))
    got = t.alignment_report(docs).select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum").collect()
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(expected)
    assert t.alignment_report(docs.limit(0)).count() == 0


def test_cuts_are_found_in_any_arrangement():
    pick = np.random.default_rng(5)
    for share in (0.02, 0.3, 0.9):
        for _ in range(60):
            a, b = (np.flatnonzero(pick.random(300) < share) for _ in "ab")
            a, b = np.append(a, 300), np.append(b, 300)
            both = np.intersect1d(a, b)
            lasts = np.flatnonzero(np.isin(a, pick.choice(both, 2)) | (a == 300))
            assert (a[t.shared_cuts(a, b, lasts)] == both).all()
