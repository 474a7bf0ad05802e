"""Licence notices in texts, by Dice similarity to templates over word bigrams.

Texts and templates are normalised alike: lower case, letters and digits only, so comment marks and
line breaks do not matter.  The Dice coefficient of two sets cannot reach a threshold if one is much
smaller than the other, or if they share too little.  So a text meets only the templates of which it
holds enough bigrams, and then stretches of about the template's length are compared, wherever in
the text the notice stands.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.words import mix, split_words, text_slices

BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
)
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
#: Notices as their licences or licensors word them.  A licence can have several.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
        "in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [BSD_CLAUSES[0]],  # the opening words alone do not tell which one
    "BSD-2-Clause": [" ".join([*BSD_CLAUSES[:3], DISCLAIMER])],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        " ".join([*BSD_CLAUSES, DISCLAIMER]),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
        "display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
        "may not use this file except in compliance with the License.",
    ],
    "EPL-1.0": [
        "All rights reserved. This program and the accompanying materials are made available under the terms of "
        "the Eclipse Public License v1.0 which accompanies this distribution",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "CC0-1.0": [
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work.",
    ],
}
#: Short name, title and versions of the licences whose notices differ in nothing else.
GNU = [("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def notices() -> list[tuple[str, str]]:
    """(licence, notice) of all templates."""
    found = [(name, notice) for name, own in TEMPLATES.items() for notice in own]
    for short, title, versions in GNU:
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            terms = f"the terms of the GNU {title} Public License"
            found += [
                (name, f"This work is licensed under the GNU {title} Public License, version {version}."),
                (name, f"you can redistribute it and/or modify it under {terms} version {version} as published by "
                       "the Free Software Foundation"),
                *[(name, f"This {work} is free software: you can redistribute it and/or modify it under {terms} as "
                         f"published by the Free Software Foundation, either version {version} of the License, or "
                         "(at your option) any later version.") for work in ("program", "library")]]
    for short, title in CREATIVE_COMMONS.items():
        for version, area in CREATIVE_COMMONS_VERSIONS.items():
            found += [(f"CC-{short}-{version}", f"Licensed under CC {short} {version}."),
                      (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {title} {version} "
                                                f"{area} License.")]
    return found


def _bigrams(passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different (passage, bigram) pairs, in order."""
    words = split_words(passages)
    plain = pc.replace_substring_regex(words.types, "[^a-z0-9\\x80-\\x{10FFFF}]+", "")
    real = np.asarray(pc.binary_length(plain))[words.codes] > 0
    words.types = plain
    hashed, owner = mix(words.type_hashes())[words.codes][real], words.owners()[real]
    same = owner[1:] == owner[:-1]
    return owner[:-1][same], mix(mix(hashed[:-1]) + hashed[1:])[same]


@cache
def _templates() -> tuple[list[str], np.ndarray, np.ndarray]:
    """Names, the different bigrams of all templates, and which template holds which."""
    names, texts = zip(*notices(), strict=True)
    owner, pairs = _bigrams(pa.array(texts))
    known, place = np.unique(pairs, return_inverse=True)
    # The last row stands for every other bigram.
    holds = np.zeros((len(known) + 1, len(names)), bool)
    holds[place, owner] = True
    return list(names), known, holds


def _likest_stretch(places: np.ndarray, pairs: np.ndarray, holds: np.ndarray) -> tuple[int, float]:
    """Bigrams shared with a template, and Dice coefficient, of the stretch of a text most like it."""
    size = int(holds.sum())
    hits = np.concatenate([[0], np.cumsum(holds[places])])
    best = (0, 0.0)
    for share in (2 / 3, 0.8, 1, 1.25, 1.5):
        length = min(max(round(share * size), 1), len(places))
        start = int(np.argmax(hits[length:] - hits[:len(hits) - length]))
        stretch = slice(start, start + length)
        shared = int(np.count_nonzero(holds[np.unique(places[stretch])]))
        best = max(best, (shared, 2 * shared / (len(np.unique(pairs[stretch])) + size)), key=lambda x: x[1])
    return best


def best_licence(texts: pa.Array, threshold: float) -> tuple[list[str | None], np.ndarray]:
    """The licence whose notice each text holds, and how similar the wording is."""
    names, known, holds = _templates()
    owner, pairs = _bigrams(pc.fill_null(texts, ""))
    places = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    places = np.where(known[places] == pairs, places, len(known))
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    name: list[str | None] = [None] * len(texts)
    score = np.zeros(len(texts))
    # Two sets with this Dice coefficient share at least so much of either.
    least = np.maximum(threshold / (2 - threshold) * holds.sum(axis=0), 1)
    for i in np.flatnonzero(np.bincount(owner, places < len(known), len(texts)) >= least.min()):
        own = slice(starts[i], starts[i + 1])
        most = 0
        for t in np.flatnonzero(holds[np.unique(places[own])].sum(axis=0) >= least):
            shared, dice = _likest_stretch(places[own], pairs[own], holds[:, t])
            if dice >= threshold and (shared, dice) > (most, score[i]):
                name[i], most, score[i] = names[t], shared, dice
    return name, score


def scan_licences(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``licence``, the licence that a text names or quotes, and ``similarity``.

    Of several notices the one with the most words in common with its template counts, then the most
    similar one, then the first template.  Texts without a stretch that is at least ``threshold`` like
    a notice, null and empty texts have a null licence and similarity 0.  Columns of ``docs`` with
    these two names are replaced; all others stay, and so do repeated rows.
    """
    @F.arrow_udf("struct<licence: string, similarity: double>")
    def scan(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for start, end in text_slices(texts):
            name, score = best_licence(texts.slice(start, end - start), threshold)
            names += name
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                          ["licence", "similarity"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("licence", "similarity")]
    found = docs.select(*kept, scan("text").alias("similarity"))
    return found.select(*kept, F.col("similarity.licence"), F.col("similarity.similarity"))
