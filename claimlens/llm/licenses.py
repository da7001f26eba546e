"""Licence texts and notices in documents, by the Dice coefficient over word bigrams.

Long licences are known by their titles and by the headers that their texts tell authors to use.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED."""
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."

#: Licence and the wording of a text or notice that grants it. A licence may have several.
NOTICES = (
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    ("BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)
SIMILARITY = 0.8


def _words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def _bigrams(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _telling_words(bigrams: list[str], similarity: float) -> set[str]:
    """Words without which a passage can't be similar enough.

    A passage without them shares at most the other r bigrams, so its coefficient is at most
    2r / (r + n). Long words come first, as few other passages hold them.
    """
    left, telling = set(bigrams), set()
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        if 2 * len(left) / (len(left) + len(bigrams)) < similarity:
            break
        telling.add(word)
        left = {b for b in left if word not in b.split()}
    return telling


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """The licences that each document grants, each by its closest notice.

    Reads doc_id and text. Returns doc_id, licenses (sorted, each once), license (of the most
    similar notice; a tie goes to the first by name) and similarity, with a row for each row of
    `documents`. Lines and paragraphs are compared, and so are the words around each telling word, as
    many as the notice has, so that a notice may stand anywhere in a text. All are compared without
    case and punctuation, as sets of word bigrams. The number of bigrams bounds the coefficient, and
    notices out of that bound are not compared. A null
    or empty text, or one without a notice, has an empty list and nulls.
    """
    notices = [(name, text) for name, text in notices if _bigrams(text)]
    templates = [(name, _bigrams(text)) for name, text in notices]
    if not templates:
        raise ValueError("A notice needs two words at least.")
    telling = sorted(set().union(*(_telling_words(bigrams, similarity) for _, bigrams in templates)))
    pattern = rf"(?i)(?<![0-9a-z])(?:{'|'.join(telling)})(?![0-9a-z])"
    low, high = similarity / (2 - similarity), (2 - similarity) / similarity

    text = F.coalesce("text", F.lit(""))
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda x: x.contains("\n"))
    passages = F.filter(F.concat(F.split(text, "\n"), paragraphs), lambda x: x.rlike(pattern))

    def split(passage: Column) -> Column:
        return F.filter(F.split(F.lower(passage), "[^0-9a-z]+"), lambda w: w != "")

    def bigrams(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))

    def closest(pairs: Column) -> Column:
        scores = [
            F.struct(
                F.when(F.size(pairs).between(low * len(own), high * len(own)), -2 * F.size(F.array_intersect(pairs, F.lit(own))) / (F.size(pairs) + len(own))).otherwise(0.0).alias("distance"),
                F.lit(name).alias("license"),
            )
            for name, own in templates
        ]
        return F.array_min(F.array(*scores))

    known = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(own).alias("bigrams"), F.lit(len(_words(notice))).alias("size")) for (name, own), (_, notice) in zip(templates, notices, strict=True)))
    places = {word: [(k, at) for k, (_, notice) in enumerate(notices) for at, w in enumerate(_words(notice)) if w == word] for word in telling}
    aligned = F.create_map(*(x for word, own in places.items() for x in (F.lit(word), F.array(*(F.struct(F.lit(k).alias("notice"), F.lit(at).alias("before")) for k, at in own)))))

    def closest_around(words: Column, at: Column) -> Column:
        """The closest notice that has the word at this place, each laid over the text by that word."""

        def laid(place: Column) -> Column:
            notice, start = F.get(known, place["notice"]), at - place["before"]
            pairs = bigrams(F.slice(words, F.greatest(start, F.lit(0)) + 1, notice["size"] + F.least(start, F.lit(0))))
            return F.struct((-2 * F.size(F.array_intersect(pairs, notice["bigrams"])) / (F.size(pairs) + F.size(notice["bigrams"]))).alias("distance"), notice["license"].alias("license"))

        return F.array_min(F.transform(F.element_at(aligned, F.get(words, at)), laid))

    def around(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(telling), i)), lambda i: i.isNotNull())
        return F.transform(hits, lambda i: closest_around(words, i))

    compared = F.concat(F.transform(F.transform(passages, lambda x: bigrams(split(x))), closest), F.flatten(F.transform(F.array(split(text)), around)))
    matches = F.filter(compared, lambda x: x["distance"] <= -similarity)
    first = F.array_min("matches")
    return documents.select("doc_id", F.when(text.rlike(pattern), matches).alias("matches")).select(
        "doc_id",
        F.coalesce(F.array_sort(F.array_distinct("matches.license")), F.array().cast("array<string>")).alias("licenses"),
        first["license"].alias("license"),
        (-first["distance"]).alias("similarity"),
    )
