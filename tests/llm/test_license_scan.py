"""Licence notices in texts, against the licences they come from and a plain Dice coefficient."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from ridewire.llm import license_scan

GNU = ("it under the terms of the GNU {} Public License as published by the Free Software Foundation{} either version {} "
       "of the License, or (at your option) any later version.")
DOCUMENTS = {
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify\n" + GNU.format("General", ";", 2),
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify\n" + GNU.format("General", ",", 3),
    "LGPL-2.1": "This library is free software; you can redistribute it and/or\nmodify "
                + GNU.format("Lesser General", ";", 2.1),
    "AGPL-3.0": "# This program is free software: you can redistribute it and/or modify\n# "
                + GNU.format("Affero General", ",", 3),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-3.0": "Photos: licensed under CC BY-NC 3.0. All of them.",
    "BSD-2-Clause": "\n\n".join([*license_scan.BSD_CLAUSES[:3], license_scan.DISCLAIMER + " AND ANY EXPRESS"]),
    "BSD-3-Clause": "\n\n".join([*license_scan.BSD_CLAUSES, license_scan.DISCLAIMER + " AND ANY EXPRESS"]),
}


def test_versions_and_variants_are_told_apart():
    for text in ("{}", "Many other words stand before it.\n{}\n\nAnd some words more come after it, in another line."):
        names, score = license_scan.best_licence(pa.array([text.format(d) for d in DOCUMENTS.values()]), 0.8)
        assert names == list(DOCUMENTS) and min(score) > 0.9


def test_a_whole_licence_in_a_comment_block():
    grant = license_scan.TEMPLATES["MIT"][-1].split()
    lines = ["The MIT License", "", "Copyright (c) 2020 A. Nobody", "",
             *[" ".join(grant[i:i + 9]) for i in range(0, len(grant), 9)], "",
             "The above copyright notice and this permission notice shall be included in all",
             "copies or substantial portions of the Software."]
    block = "/*\n" + "\n".join(" * " + line for line in lines) + "\n */\nint main() { return 0; }\n" * 300
    assert license_scan.best_licence(pa.array([block]), 0.8)[0] == ["MIT"]


def test_every_notice_names_its_licence_with_its_dice_coefficient():
    def bigrams(text: str) -> set:
        words = [w for w in (re.sub("[^a-z0-9]", "", w) for w in text.lower().split()) if w]
        return set(zip(words, words[1:], strict=False))

    names, notices = zip(*license_scan.notices(), strict=True)
    cut = [notice.split(" ", 1)[1] if len(notice.split()) > 12 else notice for notice in notices]
    found, score = license_scan.best_licence(pa.array(cut), 0.8)
    for name, text, got, dice in zip(names, cut, found, score, strict=True):
        assert got == name, text
        best = max(2 * len(bigrams(text) & bigrams(n)) / (len(bigrams(text)) + len(bigrams(n)))
                   for own, n in zip(names, notices, strict=True) if own == name)
        assert dice == pytest.approx(best, abs=0.02)


def test_odd_rows_and_column_names(spark):
    rows = [(1, None, 7, "a"), (2, "", 7, "a"), (3, "Released under the MIT License.", 7, "a"),
            (3, "Released under the MIT License.", 7, "a"), (4, "the license " * 5000, 7, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, licence string")
    found = license_scan.scan_licences(table)
    assert found.columns == ["doc_id", "text", "a.b", "licence", "similarity"]
    assert sorted((r.doc_id, r.licence or "", r.similarity) for r in found.collect()) == [
        (1, "", 0.0), (2, "", 0.0), (3, "MIT", 1.0), (3, "MIT", 1.0), (4, "", 0.0)]
    assert license_scan.scan_licences(table.limit(0)).count() == 0
