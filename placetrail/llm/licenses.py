"""License scanning: how much of a known license text a document holds, and where.

Words that occur once in both a passage and a license template are anchors; the longest run
of anchors in the same order is kept, and the gaps between them are aligned the same way. The
share of the template's words found in order is the coverage. Short notices are known by the
license's name where the words around it say that something is licensed that way.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.tables import steps, texts_of

# License texts to look for, by name.
TEMPLATES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
        "details."),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
        "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution."),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
        "later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License "
        "for more details."),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for "
        "more details."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
        '"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
        "purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following "
        "restrictions:"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means."),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
        "and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the "
        "Software is furnished to do so"),
    "Rights reserved": "All rights reserved",
}
# How notices write the names of licenses; a space stands for anything between two words.
NAMES = {
    "AGPL": "(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl",
    "LGPL": "(?:gnu )?(?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl",
    "GPL": "(?:gnu )?general public licen[sc]e|(?:gnu )?gpl",
    "Apache": "apache(?: software)?|asl",
    "MPL": "mozilla public|mpl",
    "EPL": "eclipse public|epl",
    "EUPL": "european union public|eupl",
    "CDDL": "common development and distribution|cddl",
    "Artistic": "artistic licen[sc]e",
    "BSL": "boost(?: software)?|bsl",
    "PSF": "python software foundation|psf",
    "MIT": "mit(?: x11)?|expat",
    "ISC": "isc",
    "Zlib": "zlib(?: libpng)?",
    "Unlicense": "unlicense",
    "WTFPL": "wtfpl|do what the fuck you want to public",
    "BSD": "(?:[0234] clause |(?:two|three|four) clause )?bsd(?: [0234] clause| (?:two|three|four) clause)?",
    "CC-BY-NC-SA": "(?:cc by|creative commons attribution) (?:nc sa|non ?commercial share ?alike)",
    "CC-BY-NC-ND": "(?:cc by|creative commons attribution) (?:nc nd|non ?commercial no ?deriv(?:ative)?s(?: works)?)",
    "CC-BY-NC": "(?:cc by|creative commons attribution) (?:nc|non ?commercial)",
    "CC-BY-SA": "(?:cc by|creative commons attribution) (?:sa|share ?alike)",
    "CC-BY-ND": "(?:cc by|creative commons attribution) (?:nd|no ?deriv(?:ative)?s(?: works)?)",
    "CC-BY": "cc by|creative commons attribution",
    "CC0": "(?:creative commons )?cc0|creative commons zero",
}
# Licenses whose notices are told apart by version.
VERSIONED = {"AGPL", "LGPL", "GPL", "Apache", "MPL", "EPL", "EUPL", "CDDL", "Artistic", "BSL"}


def _spaced(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace(" ", r"(?:[\W_]+)"))


ANY_NAME = "(?P<name>" + "|".join(NAMES.values()) + ")"
VERSION = r"(?:[\s,(-]*v(?:ersion|er)?\.?\s*|[\s-]*)(\d(?:\.\d+)?)"
# What can stand right before a license's name. Each begins with plain letters, which makes the search fast.
CONTEXTS = [_spaced(c) for c in ("under ", "subject to ", "covered by ", "governed by ", r"licen[sc]ed (?:by|with) ",
                                 r"licen[sc]e(?: identifier)?[\x22'\s]*[:=] ")]
# After these words with "under" the name is enough; otherwise a version or the word "license" must follow it.
GRANTED = _spaced(
    r"(?<![^\W_])(?:licen[sc]ed|released|distributed|redistributed|published|available|provided|offered|issued|shared|open sourced)"
    r" (?:[^\W_]+(?:[^\w.]|_)+){0,6}?\Z")
GRANTED_CHARS = 120
LICENSE = _spaced(
    r"(?:(?:the|an?|both|either|terms|conditions|provisions|of|and|or|version|free|open|source|permissive|standard|new|modified"
    rf"|simplified|revised|original) ){{0,8}}{ANY_NAME}(?:{VERSION})?"
    rf"(?P<said>(?: (?:international|unported|generic|universal|public|software|style))* licen[sc]es?(?:{VERSION})?)?(?![^\W_])")
FURTHER = re.compile(r"[\s,/()]*(?:(?:and|or)\b[\s,/()]*)+|\s*/\s*")
LICENSED = re.compile(r"licen[sc]ed(?![^\W_])")
NAME_BEFORE = _spaced(rf"(?<![^\W_]){ANY_NAME}(?:{VERSION})? \Z")
KNOWN = {name: _spaced(pattern) for name, pattern in NAMES.items()}


def notices(text: str) -> Iterator[tuple[str, int, int]]:
    """License names with their context, such as "released under the MIT License": (name, start, end)."""
    low = text.replace("\u0130", "I").lower()  # the one letter that grows in lower case
    for context in CONTEXTS:
        for c in context.finditer(low):
            m = LICENSE.match(low, c.end())
            if not m or c.start() and low[c.start() - 1].isalnum():
                continue
            base = max(0, c.start() - GRANTED_CHARS)
            granted = GRANTED.search(low[base:c.start()]) if context is CONTEXTS[0] else None
            if not (granted or context is CONTEXTS[-1] or m["said"] or m[2]):
                continue
            start = base + granted.start() if granted else c.start()
            while m:
                yield _label(m), start, m.end()
                more = FURTHER.match(low, m.end())
                start = more.end() if more else 0
                m = LICENSE.match(low, start) if more else None
    for c in LICENSED.finditer(low):
        base = max(0, c.start() - GRANTED_CHARS)
        if m := NAME_BEFORE.search(low[base:c.start()]):
            yield _label(m), base + m.start(), c.end()


def _label(m: re.Match) -> str:
    name = next(n for n, pattern in KNOWN.items() if pattern.fullmatch(m["name"]))
    version = next((g for g in m.groups()[1:] if g and g[0].isdigit()), None) if name in VERSIONED else None
    return f"{name}-{version if '.' in version else version + '.0'} notice" if version else f"{name} notice"


WORD = re.compile(r"[^\W_]+")
LEAST_COVERAGE = 0.8
# Shorter templates have no word to spare, so all of their words must be there.
NOTICE_WORDS = 20


@dataclass(frozen=True)
class Template:
    name: str
    words: tuple[str, ...]
    probes: frozenset[str]  # a text without any of these cannot reach the coverage
    places: dict[tuple[str, ...], list[int]]  # where the template has each run of words

    @classmethod
    def of(cls, name: str, text: str, least: float) -> Template:
        words = tuple(w.lower() for w in WORD.findall(text))
        missing, probes = len(words) - _needed(words, least), set()
        for w in sorted(set(words), key=lambda w: (-len(w), w)):
            if missing < 0:
                break
            probes.add(w)
            missing -= words.count(w)
        places: dict[tuple[str, ...], list[int]] = {}
        for i in range(len(words) - _run(words) + 1):
            places.setdefault(words[i:i + _run(words)], []).append(i)
        return cls(name, words, frozenset(probes), places)


def _needed(words: tuple[str, ...], least: float) -> int:
    return len(words) if len(words) < NOTICE_WORDS else ceil(least * len(words))


def _run(words: tuple[str, ...]) -> int:
    """Words in a row that any passage with enough coverage shares with the template."""
    return min(3, max(1, len(words) // 2))


def matched_words(a: list[str], b: list[str] | tuple[str, ...]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in order in both, by patience alignment."""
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
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _longest_rising([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, already in order of the first place, that rises in the second."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [j], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def find_licenses(text: str, templates: tuple[Template, ...], least: float = LEAST_COVERAGE) -> list[dict]:
    """Passages that cover a template and notices, in order; of overlapping ones the one with most words stays."""
    spots = [(m.start(), m.end()) for m in WORD.finditer(text)]
    words = [text[s:e].lower() for s, e in spots]
    found = []
    for t in templates:
        n, run = len(t.words), _run(t.words)
        slack = n // 4 + 2
        begins = sorted({i - j for i in range(len(words) - run + 1) for j in t.places.get(tuple(words[i:i + run]), ())})
        until = None
        for k, begin in enumerate(begins):
            if until is not None and begin <= until:
                continue
            until = begin + slack
            last = max(b for b in begins[k:k + 2 * slack + 1] if b <= until)
            low, high = max(0, begin - slack), min(len(words), last + n + slack)
            pairs = matched_words(words[low:high], t.words)
            if pairs and len(pairs) >= _needed(t.words, least):
                found.append((len(pairs), t.name, low + pairs[0][0], low + pairs[-1][0], len(pairs) / n))
    starts = [start for start, _ in spots]
    for name, start, end in notices(text):
        first, last = bisect_left(starts, start), bisect_left(starts, end) - 1
        found.append((last - first + 1, name, first, last, 1.0))
    kept: list[tuple] = []
    for hit in sorted(found, key=lambda h: (-h[0], -h[4], h[2], h[1])):
        if all(hit[3] < k[2] or hit[2] > k[3] for k in kept):
            kept.append(hit)
    return [{"license": name, "start": spots[first][0], "end": spots[last][1], "coverage": coverage}
            for _, name, first, last, coverage in sorted(kept, key=lambda h: h[2])]


@lru_cache(maxsize=8)
def prepared(templates: tuple[tuple[str, str], ...], least: float) -> tuple[Template, ...]:
    return tuple(Template.of(name, text, least) for name, text in templates)


FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least_coverage: float = LEAST_COVERAGE,
                  id_column: str = "doc_id") -> DataFrame:
    """The licenses in each whole text: the id column and ``licenses``, an array of (license,
    start, end, coverage) in page order, offsets in code points.

    One row per input row; a null or empty text has none. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    given = tuple(templates.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prepared(given, least_coverage)
        probes = frozenset().union(*(t.probes for t in known))
        for batch in batches:
            for part in steps(batch, "text"):
                found = []
                for text in texts_of(part):
                    seen = probes.intersection(map(str.lower, WORD.findall(text)))
                    likely = tuple(t for t in known if seen & t.probes) if seen else ()
                    found.append(find_licenses(text, likely, least_coverage) if likely or any(notices(text)) else [])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, FOUND)], ["id", "licenses"])

    schema = f"id {id_type}, licenses array<struct<license:string,start:bigint,end:bigint,coverage:double>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
