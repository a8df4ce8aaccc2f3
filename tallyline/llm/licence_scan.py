"""Licence notices in text, by likeness to templates.

Lines, sentences, paragraphs and runs of neighbouring sentences or lines are normalised to lower-case words and compared with each template by
the Dice coefficient of their sets of word pairs. A template is only compared with passages whose size
makes the wanted likeness possible. Notices of related licences are nearly the same, so the version and the
terms that tell them apart, such as "Lesser" or "NonCommercial", must agree as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

LIKENESS = 0.8

# The GNU licences by their names and versions, and the Creative Commons ones by their terms.
GNU_LICENCES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
COMMONS_TERMS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
COMMONS_VERSIONS = (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International"))

# Licences and the notices by which texts declare them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((key, f"This work is licensed under the GNU {name}, version {version}.") for key, name, version in GNU_LICENCES),
    *(
        (key, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for key, name, version in GNU_LICENCES
    ),
    *(
        (f"CC-{key}-{version}", f"This work is licensed under a Creative Commons {terms} {version} {scope} License.")
        for key, terms in COMMONS_TERMS
        for version, scope in COMMONS_VERSIONS
    ),
    *((f"CC-{key}-{version}", f"Licensed under CC {key} {version}.") for key, _ in COMMONS_TERMS for version, _ in COMMONS_VERSIONS),
)

# Words that tell licences of one family apart, whatever else their notices share.
TERMS = {
    "lesser": r"lesser|library(?=\s+general)",
    "affero": r"affero",
    "nc": r"non-?commercial|nc",
    "nd": r"no-?deriv(?:ative)?s?(?:\s+works)?|nd",
    "sa": r"share-?alike|sa",
}
TERM = re.compile(rf"\b(?:{'|'.join(f'(?P<{name}>{words})' for name, words in TERMS.items())})\b", re.IGNORECASE)
VERSION = re.compile(r"(?:\bversion|\bv\.?|\blicen[sc]e,?|\bcommons [a-z-]+|\bby(?:-[a-z]{2})*)[\s*#/;%-]*([0-9]+(?:\.[0-9]+)?)", re.IGNORECASE)

WORD = re.compile(r"[^\W_]+")
LINE = re.compile(r"[^\r\n]+")
SENTENCE = re.compile(r"\S.*?(?:[.!?:](?=\s)|$)")

# A line that parts paragraphs: blanks and the signs of a comment.
BLANK = re.compile(r"[\s*/#;%!<>-]*")

FOUND = "array<struct<licence:string,start:int,end:int,likeness:double>>"


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return set(zip(words, words[1:], strict=False))


def kind(notice: str) -> tuple[frozenset[str], float | None]:
    """The terms and the version that a notice names."""
    version = VERSION.search(notice)
    return frozenset(m.lastgroup for m in TERM.finditer(notice)), float(version[1]) if version else None


def same_kind(notice: tuple, template: tuple) -> bool:
    """Whether a notice has a template's terms, and its version if the template has one."""
    return notice[0] == template[0] and template[1] in (None, notice[1])


class LicenceIndex:
    """Templates by the sizes of the passages that can be like them."""

    def __init__(self, templates=TEMPLATES, likeness: float = LIKENESS):
        self.likeness = likeness
        self.templates = [(name, pairs) for name, text in templates if (pairs := word_pairs(text))]
        self.kinds = [kind(text) for _, text in templates if word_pairs(text)]
        # Both share the smaller set at most, which bounds the sizes of passages worth comparing.
        possible = lambda a, b: 2 * min(a, b) / (a + b) >= likeness
        largest = int(2 * max(len(pairs) for _, pairs in self.templates) / likeness)
        self.by_size = {
            size: [i for i, (_, pairs) in enumerate(self.templates) if possible(size, len(pairs))]
            for size in range(1, largest + 1)
        }
        # For each template the least pairs to share with it, and the most words of a run that is like it.
        self.bounds = [
            (pairs, likeness * len(pairs) / (2 - likeness), (2 - likeness) / likeness * len(WORD.findall(text)))
            for _, text in templates
            if (pairs := word_pairs(text))
        ]
        self.fewest = min(least for _, least, _ in self.bounds)
        self.known = set().union(*(pairs for _, pairs in self.templates))

    def best(self, passage: str) -> tuple[str, float] | None:
        """The most similar template of the passage's kind (the first of equals) and its likeness, or None."""
        pairs = word_pairs(passage)
        candidates = self.by_size.get(len(pairs))
        # A template that is alike shares at least so many of the passage's pairs.
        if not candidates or len(self.known & pairs) * (2 - self.likeness) < self.likeness * len(pairs):
            return None
        found = kind(passage)
        candidates = [i for i in candidates if same_kind(found, self.kinds[i])]
        if not candidates:
            return None
        dice = lambda i: 2 * len(pairs & self.templates[i][1]) / (len(pairs) + len(self.templates[i][1]))
        best = max(candidates, key=dice)
        return (self.templates[best][0], dice(best)) if dice(best) >= self.likeness else None

    def runs(self, text: str, first: int, last: int) -> Iterator[tuple[int, int]]:
        """Runs of neighbouring sentences, also over line breaks, in a paragraph that has enough of a template."""
        shared = word_pairs(text[first:last]) & self.known
        if len(shared) < self.fewest:
            return
        likely = [(pairs, least, most) for pairs, least, most in self.bounds if len(shared & pairs) >= least]
        if not likely:
            return
        pieces = []
        for line in LINE.finditer(text, first, last):
            for sentence in SENTENCE.finditer(text, *line.span()):
                if words := list(WORD.finditer(text, *sentence.span())):
                    pieces.append((words[0].start(), sentence.end(), [w[0].lower() for w in words]))
        most = max(most for _, _, most in likely)
        for i, (start, _, words) in enumerate(pieces):
            words = list(words)
            for _, end, more in pieces[i + 1 :]:
                words += more
                if len(words) > most:
                    break
                found = set(zip(words, words[1:], strict=False))
                if any(len(found & pairs) >= least for pairs, least, _ in likely):
                    yield start, end

    def passages(self, text: str) -> Iterator[tuple[int, int]]:
        """Lines, the sentences of lines that hold several, paragraphs of several lines, and runs in paragraphs."""
        first, last, lines = 0, 0, 0
        for line in LINE.finditer(text):
            start, end = line.span()
            blank = BLANK.fullmatch(line[0])
            if lines and (blank or text.count("\n", last, start) != 1):
                if lines > 1:
                    yield first, last
                yield from self.runs(text, first, last)
            if blank:
                lines = 0
                continue
            lines = lines + 1 if lines and text.count("\n", last, start) == 1 else 1
            first, last = (first if lines > 1 else start), end
            yield start, end
            sentences = [s.span() for s in SENTENCE.finditer(text, start, end)]
            if len(sentences) > 1:
                yield from sentences
        if lines > 1:
            yield first, last
        if lines:
            yield from self.runs(text, first, last)

    def scan(self, text: str) -> list[dict]:
        """All notices in a text; of passages within each other the most similar one."""
        found = []
        for start, end in self.passages(text):
            if match := self.best(text[start:end]):
                found.append((match[1], start - end, start, end, match[0]))
        kept: list[tuple[int, int, str, float]] = []
        for score, _, start, end, name in sorted(found, key=lambda f: (-f[0], f[1], f[2])):
            if all(end <= s or e <= start for s, e, _, _ in kept):
                kept.append((start, end, name, score))
        return [{"licence": n, "start": s, "end": e, "likeness": x} for s, e, n, x in sorted(kept)]


def licence_notices(docs: DataFrame, templates=TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id, licence, start, end, likeness``, offsets in code points.

    Texts without a notice, NULL and empty ones have no rows. Repeated rows are scanned as often as they
    occur. Other columns are ignored, and an empty table gives no rows.
    """
    index = LicenceIndex(templates)

    @arrow_udf(FOUND)
    def notices(texts: pa.Array) -> pa.Array:
        notice = pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("likeness", pa.float64())])
        return pa.array((index.scan(t.as_py() or "") for t in texts), pa.list_(notice))

    return docs.select(F.col(id_col).alias("doc_id"), F.inline(notices(F.col(text_col))))
