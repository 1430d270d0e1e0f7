"""License notices in text: matched coverage and spans.

Word trigrams of the known notices are thinned by winnowing and kept in an
inverted index.  A document whose trigrams hit the index is aligned with the
notice around the place the hits suggest, within a band of allowed shifts.
Notices too short to share a trigram with every text that matches well enough are
looked up by their rarest words instead.  Related licenses differ in a word or a version number, so these must match exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbase.llm.minhash import mix64

#: Words per fingerprint, fingerprints per winnowing window, least share of a notice that must match.
WORDS, WINDOW, LEAST = 3, 2, 0.8

#: Words too frequent to look a notice up by; numbers are as well.
_COMMON = frozenset(b"a all and by for in is of or terms the this to under with work".split())

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_2 = _BSD + (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ADVERTISING = (
    " 3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_NAMES = (
    " {}. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _known() -> dict[str, tuple[str, ...]]:
    """Per notice its text and the phrases that tell its license from related ones."""
    known = {
        "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "apache", "2 0"),
        "Apache-2.0 v": ("Licensed under the Apache License v2.0.", "apache", "v2 0"),
        "Apache-2.0 header": (
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at "
            "http://www.apache.org/licenses/LICENSE-2.0", "apache license", "2 0",
        ),
        "MIT": ("Released under the MIT License.", "mit"),
        "MIT grant": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so",
        ),
        "ISC": ("Released under the ISC License.", "isc"),
        "ISC grant": (
            _ISC + ", provided that the above copyright notice and this permission notice appear in all copies",
            "provided that",
        ),
        "0BSD grant": (_ISC,),
        "BSD": ("Released under the BSD License.", "bsd"),
        "BSD grant": (_BSD,),
        "BSD-2-Clause grant": (_BSD_2,),
        "BSD-3-Clause grant": (_BSD_2 + _BSD_NAMES.format(3), "endorse or promote"),
        "BSD-4-Clause grant": (
            _BSD_2 + _BSD_ADVERTISING + _BSD_NAMES.format(4), "advertising materials", "endorse or promote",
        ),
        "MPL-2.0": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla", "2 0",
        ),
        "MPL-1.1": (
            "The contents of this file are subject to the Mozilla Public License Version 1.1", "mozilla", "1 1",
        ),
        "CC0-1.0": ("Licensed under CC0 1.0.", "cc0"),
        "CC0-1.0 dedication": ("CC0 1.0 Universal Public Domain Dedication", "cc0"),
        "CC0-1.0 waiver": (
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work",
        ),
        "Unlicense": ("This is free and unencumbered software released into the public domain.", "unencumbered"),
        "Unlicense line": ("Released under the Unlicense.", "unlicense"),
        "reserved": ("All rights reserved.",),
    }
    for n in (2, 3, 4):
        known[f"BSD-{n}-Clause"] = (f"Licensed under the BSD {n}-Clause License.", "bsd", f"{n} clause")
    for kind, title, versions in (
        ("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
        ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",)),
    ):
        name = f"gnu {title} public license".lower()
        if title != "Library General":
            known[kind] = (f"Licensed under the GNU {title} Public License.", name)
            known[f"{kind} header"] = (_GNU_HEADER.format(title), name)
        for version in versions:
            spoken = version.removesuffix(".0")
            number = spoken.replace(".", " ")
            line = f"icensed under the GNU {title} Public License"
            known[f"{kind}-{version}"] = (f"L{line}, version {spoken}.", name, number)
            known[f"{kind}-{version} v"] = (f"L{line} v{spoken}.", name, f"v{number}")
            known[f"{kind}-{version} header"] = (
                f"{_GNU_HEADER.format(title)}, either version {spoken} of the License, or (at your option) any later "
                "version", name, f"version {number}",
            )
            if kind == "GPL":
                known[f"{kind}-{version} line"] = known[f"{kind}-{version}"]
                known[f"{kind}-{version}"] = (f"This work is l{line}, version {spoken}.", name, number)
    for version in ("1.0", "2.0"):
        number = version.replace(".", " ")
        known[f"EPL-{version}"] = (f"Licensed under the Eclipse Public License, Version {version}.", "eclipse", number)
        for suffix, v in ("", ""), (" v", "v"):
            known[f"EPL-{version} header{suffix}"] = (
                "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                f"License {v}{version}", "eclipse", v + number,
            )
        known[f"EPL-{version} v"] = (f"Licensed under the Eclipse Public License v{version}.", "eclipse", f"v{number}")
    for terms, title in _CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            short, full = f"CC {terms} {version}", f"Creative Commons {title} {version}"
            known[f"CC-{terms}-{version}"] = (f"Licensed under {short}.", re.sub(r"\W", " ", short.lower()))
            known[f"CC-{terms}-{version} title"] = (f"Licensed under a {full}", re.sub(r"\W", " ", full.lower()))
    return known | _marks([name for name in known if re.fullmatch(r"[A-Z0-9][\w.-]*\d|MIT|ISC|Unlicense|BSD-.-Clause", name)])


def _marks(licenses: list[str]) -> dict[str, tuple[str, ...]]:
    """Identifiers, titles and short names, which must stand unbroken."""
    marks = {f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in [*licenses, "0BSD"]}
    marks |= {
        "MIT name": "MIT License", "ISC name": "ISC License", "Apache-2.0 title": "Apache License Version 2.0",
        "GPL-2.0 title": "GNU General Public License Version 2", "GPL-3.0 title": "GNU General Public License Version 3",
        "LGPL-2.1 title": "GNU Lesser General Public License Version 2.1",
        "LGPL-3.0 title": "GNU Lesser General Public License Version 3",
        "AGPL-3.0 title": "GNU Affero General Public License Version 3",
    }
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        kind, version = name.removesuffix(".0").split("-")
        marks |= {f"{name} name": f"GNU {kind} v{version}", f"{name} short name": f"{kind}v{version}"}
    return {name: (mark, " ".join(re.split(r"\W+", mark.lower()))) for name, mark in marks.items()}


#: Standard license notices and grants, by SPDX identifier.
NOTICES = {name: text for name, (text, *_) in _known().items()}
#: Phrases a text must hold unbroken for a notice: a missing or added word there means another license.
DECISIVE = {name: tuple(phrases) for name, (_, *phrases) in _known().items()}

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SPACED = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_SPACED).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _fingerprints(words: np.ndarray) -> np.ndarray:
    """One hash per run of ``WORDS`` words."""
    n = max(0, len(words) - WORDS + 1)
    out = np.zeros(n, np.uint64)
    for k in range(WORDS):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n])
    return out


def winnow(prints: np.ndarray) -> list[int]:
    """Positions of the smallest fingerprint of every window, the last one on ties."""
    if len(prints) <= WINDOW:
        return [int(prints.argmin())] if len(prints) else []
    windows = np.lib.stride_tricks.sliding_window_view(prints, WINDOW)[:, ::-1]
    return sorted({i + WINDOW - 1 - int(j) for i, j in enumerate(windows.argmin(axis=1))})


def align(notice: list[int], words: list[int], start: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of a notice and the text near ``start``.

    Word i of the notice may match words ``start + i - band`` to ``start + i + band``.
    Returns the matched words and the first and last matched position.
    """
    none = (0, -1, -1)
    row = [none] * (2 * band + 2)
    for i, word in enumerate(notice):
        # Column c stands for text position start + i - band + c; the row before is shifted by one.
        above, row = row, [none] * (2 * band + 2)
        for c in range(2 * band + 1):
            at = start + i - band + c
            best = max(above[c + 1], row[c - 1] if c else none, key=lambda x: x[0])
            if 0 <= at < len(words) and words[at] == word and above[c][0] + 1 > best[0]:
                best = (above[c][0] + 1, above[c][1] if above[c][0] else at, at)
            row[c] = best
    return max(row, key=lambda x: x[0])


def rare_words(words: list[bytes], least: float) -> list[int]:
    """Positions of the rarest words of a notice of which every sufficient match holds one.

    Empty if every such match has a run of words long enough to hold a winnowed fingerprint.
    """
    need = math.ceil(least * len(words))
    spare = len(words) - need
    if need > (WORDS + WINDOW - 2) * (spare + 1):
        return []
    rare = sorted(range(len(words)), key=lambda i: (words[i] in _COMMON or words[i].isdigit(), -len(words[i])))
    return rare[: spare + 1]


def _hits(keys: np.ndarray, values: np.ndarray) -> list[int]:
    """Positions of the ``values`` that are among the sorted ``keys``."""
    if not len(keys):
        return []
    return np.flatnonzero(keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values).tolist()


class NoticeIndex:
    """Winnowed fingerprints and rare words of the notices, each with its notices and places."""

    def __init__(
        self, notices: dict[str, str], decisive: dict[str, tuple[str, ...]] | None = None, least: float = LEAST
    ) -> None:
        self.least = least
        self.notices = {name: _hashes(_words(text)) for name, text in notices.items()}
        self.decisive = {name: [f" {p} ".encode() for p in phrases] for name, phrases in (decisive or {}).items()}
        places, rare = defaultdict(list), defaultdict(list)
        self.short = set()
        for name, words in self.notices.items():
            if chosen := rare_words(_words(notices[name]), least):
                self.short.add(name)
                for at in chosen:
                    rare[int(words[at])].append((name, at))
                continue
            prints = _fingerprints(words)
            for at in winnow(prints):
                places[int(prints[at])].append((name, at))
        self.places, self.rare = dict(places), dict(rare)
        self.keys, self.rare_keys = np.array(sorted(places), np.uint64), np.array(sorted(rare), np.uint64)

    def _decided(self, name: str, words: list[bytes]) -> bool:
        """Whether ``words`` hold every phrase that is decisive for the notice."""
        phrases = self.decisive.get(name)
        return not phrases or all(p in b" %b " % b" ".join(words) for p in phrases)

    def find(self, text: str) -> list[tuple[str, int, float, int, int]]:
        """``name, matched words, coverage, start, end`` of every notice in the text.

        Where matches overlap, the one with most matched words stays.
        """
        plain = _words(text)
        words = _hashes(plain)
        prints = _fingerprints(words)
        starts = defaultdict(set)
        for keys, values, places in (self.keys, prints, self.places), (self.rare_keys, words, self.rare):
            for hit in _hits(keys, values):
                for name, place in places[int(values[hit])]:
                    starts[name].add(hit - place)
        found, listed = [], words.tolist() if starts else []
        for name, places in starts.items():
            notice = self.notices[name].tolist()
            band, before = max(2, len(notice) // 8), None
            # Single words also hit beside a notice, so no place near another is skipped.
            apart = 0 if name in self.short else band
            for start in sorted(places):
                if before is None or start - before > apart:
                    if not self._decided(name, plain[max(0, start - band) : max(0, start + len(notice) + band)]):
                        continue
                    before = start
                    matched, first, last = align(notice, listed, start, band)
                    if matched >= self.least * len(notice) and self._decided(name, plain[first : last + 1]):
                        found.append((matched, matched / len(notice), name, first, last))
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        taken, out = np.zeros(len(spans), bool), []
        for matched, share, name, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                out.append((name, matched, share, spans[first][0], spans[last][1]))
        return sorted(out, key=lambda x: x[3])


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST) -> DataFrame:
    """Every license notice in the whole texts of ``docs`` (``doc_id, text``).

    ``notices`` maps names to texts and is sent to every task, so keep it to some
    thousands.  Returns ``doc_id, license, matched_words, coverage, start, end``, one row
    per notice found; positions are code points, ``end`` exclusive.  Null and empty
    texts give no row; repeated rows and null ids are scanned like any other.
    """
    index = NoticeIndex(NOTICES, DECISIVE, least) if notices is None else NoticeIndex(notices, least=least)
    names = ["doc_id", "license", "matched_words", "coverage", "start", "end"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]

    def scan(batches):
        for batch in batches:
            rows = [
                (doc_id, *hit)
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for hit in index.find(text or "")
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, matched_words int, coverage double, start long, end long"
    )
