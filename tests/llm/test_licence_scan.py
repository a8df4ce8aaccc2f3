from tallyline.llm.licence_scan import TEMPLATES, LicenceIndex, kind, licence_notices, same_kind, word_pairs

SCHEMA = "doc_id long, text string, licence string, start int"


def test_every_template_is_found_in_a_document():
    index = LicenceIndex()
    for name, notice in TEMPLATES:
        text = f"Some words before it.\n{notice}\nand some after."
        assert [(f["licence"], f["start"], f["end"]) for f in index.scan(text)] == [(name, 22, 22 + len(notice))]


def test_bounds_prune_nothing_that_is_alike():
    index = LicenceIndex()
    words = " ".join(t for _, t in TEMPLATES).split()
    for i in range(len(words)):
        for n in (3, 5, 8, 13, 40):
            passage = " ".join(words[i : i + n])
            pairs, found = word_pairs(passage), kind(passage)
            scores = [2 * len(pairs & t) / (len(pairs) + len(t)) for (_, t), k in zip(index.templates, index.kinds, strict=True) if same_kind(found, k)]
            best, most = index.best(passage), max(scores, default=0.0)
            assert (best[1] if best else 0.0) == (most if most >= index.likeness else 0.0)


def test_odd_rows(spark):
    notice = "released under the  MIT license"
    long = "plain words " * 20000
    rows = [(1, None), (2, ""), (3, f"é. {notice}! More."), (3, f"é. {notice}! More."), (4, long), (None, notice), (5, "the license of MIT")]
    found = licence_notices(spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.licence, r.start, r.end) for r in found) == [
        (0, "MIT", 0, 31), (3, "MIT", 3, 35), (3, "MIT", 3, 35)]
    assert licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_notice_over_several_lines():
    text = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee\nis hereby granted, provided that the above copyright notice and this permission notice\nappear in all copies."
    assert [(f["licence"], f["start"], f["end"]) for f in LicenceIndex().scan("x\n\n" + text)] == [("ISC", 3, 3 + len(text))]


def test_wrapped_notices_inside_longer_blocks():
    header = """/*
 * Frobnicate, a tool that turns knobs.
 * Copyright (C) 2020 Some Author
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */"""
    for name, text, first, last in (
        ("GPL-3.0", header, "This program is free", "later version."),
        ("GPL-3.0", header.replace("Author\n", "Author\n *\n").replace("version.\n", "version.\n *\n"), "This program is free", "later version."),
        ("Apache-2.0", "Some words. Licensed under the Apache\nLicense, Version 2.0. Other words\nfollow here.", "Licensed", "2.0."),
    ):
        (found,) = LicenceIndex().scan(text)
        assert found["licence"] == name
        assert text[found["start"] : found["end"]].lstrip(" *").startswith(first)
        assert text[found["start"] : found["end"]].endswith(last)


def test_related_licences_are_told_apart():
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    commons = "This work is licensed under a Creative Commons {} License."
    notices = {
        gnu.format("General Public License", "2"): "GPL-2.0",
        gnu.format("General Public License", "3"): "GPL-3.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("Library General Public License", "3"): "LGPL-3.0",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        gnu.format("General Public License", "7"): None,
        commons.format("Attribution 3.0 Unported"): "CC-BY-3.0",
        commons.format("Attribution 4.0 International"): "CC-BY-4.0",
        commons.format("Attribution-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
        commons.format("Attribution-NoDerivs 3.0 Unported"): "CC-BY-ND-3.0",
        commons.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "The contents of this file are subject to the Mozilla Public License Version\n1.1 (the \"License\"); you may not use this file except in compliance\nwith the License.": "MPL-1.1",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    }
    index = LicenceIndex()
    assert {text: next((f["licence"] for f in index.scan(text)), None) for text in notices} == notices
