"""Find license notices in texts by patience alignment with templates.

A template is aligned with a stretch of text word by word: words that occur
once in both are anchors, the longest increasing subsequence of anchors stays,
and the gaps between anchors are aligned the same way.  The notice is reported
when the aligned words cover enough of the template.

A stretch is looked at only where one of the template's key words stands.  Key
words are the longest words of a template, so many that no text without any of
them could reach the coverage.

Many notices differ only in the name or version of the license.  So the words that name
licenses, and all numbers, have to be the same in the stretch as in the template.  Where
notices overlap, the one with the most aligned words stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

#: Words that tell one license from another, besides numbers.
NAMES = frozenset(["affero", "apache", "bsd", "cc", "gnu", "lesser", "library", "mit", "mozilla", "mpl", "nc", "nd", "noncommercial", "sa", "sharealike"])

#: Notices as projects write them into files and pages, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MIT": "Released under the MIT License.",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": GPL_HEADER,
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 header": GPL_HEADER.replace("version 3", "version 2"),
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0 header": GPL_HEADER.replace("General", "Lesser General"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD-2-Clause": BSD_TEXT,
    "BSD-3-Clause": BSD_TEXT + """ Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
WORD = re.compile(r"\w+")
FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places at which ``a`` and ``b`` hold the same word, ascending in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        piles: list[int] = []  # longest increasing subsequence: least last place for each length
        tops, back = [], []
        for k, (_, j) in enumerate(anchors):
            n = bisect_left(piles, j)
            back.append(tops[n - 1] if n else -1)
            piles[n : n + 1], tops[n : n + 1] = [j], [k]
        chain, k = [], tops[-1] if tops else -1
        while k >= 0:
            chain.append(anchors[k])
            k = back[k]
        if chain:
            ends = [(a1, b1), *chain]
            pairs += chain
            gaps += [(i + 1, i1, j + 1, j1) for (i1, j1), (i, j) in zip(ends, chain)]
            gaps.append((a0, chain[-1][0], b0, chain[-1][1]))
    return sorted(pairs)


def telling(words: list[str]) -> list[str]:
    """The words that name a license or its version."""
    return [w for w in words if w in NAMES or w.isdigit()]


class Scanner:
    """Templates made ready: their words, and the key words with their places."""

    def __init__(self, templates: Mapping[str, str], coverage: float):
        import ahocorasick

        self.coverage, self.words, self.keys = coverage, {}, ahocorasick.Automaton()
        places: dict[str, list[tuple[str, int]]] = {}
        for name, text in templates.items():
            words = self.words[name] = WORD.findall(text.lower())
            missable = int((1 - coverage) * len(words) + 1e-9)
            chosen, n = [], 0
            for word, times in sorted(Counter(words).items(), key=lambda x: (-len(x[0]), x[0])):
                if n > missable:
                    break
                chosen.append(word)
                n += times
            for i, word in enumerate(words):
                if word in chosen:
                    places.setdefault(word, []).append((name, i))
        for word, where in places.items():
            self.keys.add_word(word, word)
        self.places = places
        self.telling = {name: telling(words) for name, words in self.words.items()}
        self.keys.make_automaton()

    def scan(self, text: str) -> list[dict]:
        """Notices in a text, in order; spans in characters, end exclusive, none overlapping another."""
        low = text.lower()
        if next(self.keys.iter(low), None) is None:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        best: dict[tuple[str, int], tuple[float, int]] = {}
        done: dict[str, int] = {}
        for at, word in enumerate(words):
            for name, place in self.places.get(word, ()):
                if done.get(name, 0) > at:
                    continue
                template = self.words[name]
                slack = len(template) // 5 + 1
                low_end = max(done.get(name, 0), at - place - slack)
                pairs = patience(words[low_end : at - place + len(template) + slack], template)
                if len(pairs) >= self.coverage * len(template):
                    first, last = low_end + pairs[0][0], low_end + pairs[-1][0]
                    if telling(words[first : last + 1]) == self.telling[name]:
                        best[name, first] = (len(pairs), last)
                        done[name] = last + 1
        kept: list[tuple[int, int, int, str]] = []  # first and last word, aligned words, name
        for (name, first), (pairs, last) in sorted(best.items(), key=lambda x: (-x[1][0], x[1][0] - x[1][1], x[0])):
            at = bisect_left(kept, (first,))
            if (at == 0 or kept[at - 1][1] < first) and (at == len(kept) or kept[at][0] > last):
                kept.insert(at, (first, last, pairs, name))
        return [
            {"license": name, "start": spans[first][0], "end": spans[last][1], "coverage": pairs / len(self.words[name])}
            for first, last, pairs, name in kept
        ]


def license_notices(templates: Mapping[str, str] = TEMPLATES, coverage: float = 0.8):
    """A column function from texts to arrays of (license, start, end, coverage); empty for null texts."""

    @F.arrow_udf("array<struct<license: string, start: int, end: int, coverage: double>>")
    def notices(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(templates, coverage)
        for column in texts:
            yield pa.array([scanner.scan(text.as_py() or "") for text in column], FOUND)

    return notices


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """(doc_id, notices) of every row."""
    return docs.select("doc_id", license_notices(templates, coverage)("text").alias("notices"))
