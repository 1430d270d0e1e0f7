"""License notices: whole, edited, repeated and absent."""

import random
import re

from orderbase.llm.licenses import NOTICES, find_licenses


def scan(spark, rows, **options):
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    return sorted((r.doc_id, r.license, round(r.coverage, 2), r.start, r.end) for r in found)


def test_every_notice_is_found_where_it_stands(spark):
    rows = [(i, f"é before.\n{text}\nAfter it.") for i, text in enumerate(NOTICES.values())]
    found = scan(spark, rows)
    for i, (name, text) in enumerate(NOTICES.items()):
        own = [f for f in found if f[0] == i]
        end = 10 + len(text.rstrip(".)\""))
        assert own == [(i, name, 1.0, 10, end)], own


def test_edited_notices_and_clean_text(spark):
    grant = NOTICES["MIT grant"]
    edited = grant.replace("free of charge", "at no cost at all").replace("merge, ", "").upper()
    rows = [
        (1, edited), (2, "Released under the MIT License. " * 3), (3, "The license of the driver had run out."),
        (4, None), (5, ""), (6, "rights"), (7, grant[: len(grant) // 2]), (8, "word " * 100_000 + NOTICES["GPL-3.0"]),
    ]
    found = scan(spark, rows)
    assert [f[:2] for f in found] == [(1, "MIT grant"), (2, "MIT"), (2, "MIT"), (2, "MIT"), (8, "GPL-3.0")]
    assert 0.8 <= found[0][2] < 1
    assert found[-1][3] == 500_000


def test_own_notices_and_empty_table(spark):
    assert scan(spark, [(1, "do what you like with it")], notices={"free": "Do what you like"}) == [(1, "free", 1.0, 0, 16)]
    assert scan(spark, [(1, "x y z")], notices={}) == []
    assert scan(spark, []) == []


def test_related_licenses_are_told_apart(spark):
    bsd = NOTICES["BSD-3-Clause grant"]
    lines = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "It is licensed under the GNU Lesser General Public License, version 2.1 or later": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY 7.0.": None,
        "Released under the ISC License.": "ISC",
        "Released under the Foo License.": None,
        "Licensed under the Eclipse Public License, Version 2.0.": "EPL-2.0",
        bsd[: bsd.index(" 3. Neither")]: "BSD-2-Clause grant",
        bsd.replace("the copyright holder", "Example University"): "BSD-3-Clause grant",
    }
    found = {f[0]: f[1] for f in scan(spark, list(enumerate(lines)))}
    assert [found.get(i) for i in range(len(lines))] == list(lines.values())


def test_short_notices_are_found_with_a_word_missing_or_added(spark):
    texts = ["Released under MIT License", "A license: Released under old MIT License", "Released under the MIT", "the MIT"]
    assert [f[:3] for f in scan(spark, list(enumerate(texts)))] == [(0, "MIT", 0.8), (1, "MIT", 0.8), (2, "MIT", 0.8)]


def test_identifiers_titles_and_short_names(spark):
    texts = {
        "MIT License\n\nCopyright (c) somebody": "MIT name",
        "# SPDX-License-Identifier: MIT": "MIT identifier",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0 identifier",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause identifier",
        "It is under the GNU GPL v3, so": "GPL-3.0 name",
        "(GPLv2)": "GPL-2.0 short name",
        "Apache License\n  Version 2.0, January 2004": "Apache-2.0 title",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "GPL-3.0 title",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3": "LGPL-3.0 title",
        "not the BSD License": None,
        "SPDX-License-Identifier: Other": None,
    }
    found = {f[0]: f[1] for f in scan(spark, list(enumerate(texts)))}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def every_place(text, notices, least=0.8):
    """Best match of each notice over all places of the text, by a plain common subsequence without any index."""
    words, found = re.findall(r"[0-9a-z]+", text.lower()), {}
    for name, notice in notices.items():
        wanted = re.findall(r"[0-9a-z]+", notice.lower())
        for start in range(len(words)):
            row = [0] * (len(wanted) + 1)
            for word in words[start : start + len(wanted)]:
                before = row[:]
                for i, w in enumerate(wanted, 1):
                    row[i] = before[i - 1] + 1 if w == word else max(before[i], row[i - 1])
            if row[-1] >= least * len(wanted):
                found[name] = max(found.get(name, 0), row[-1])
    return found


def test_edited_notices_are_found_as_by_a_search_of_every_place(spark):
    # Made-up notices without common parts, of 5 to 30 words, so that each match stands alone.
    draw = random.Random(5)
    notices = {f"n{n}": " ".join(f"w{n}x{i}" for i in range(n)) for n in range(5, 31)}
    rows = []
    for number in range(300):
        words = draw.choice(list(notices.values())).split()
        for _ in range(draw.randint(0, len(words) // 4 + 1)):
            words[draw.randrange(len(words))] = draw.choice(["other", "the"])
        around = [["filler"] * draw.randint(0, 9) for _ in range(2)]
        rows.append((number, " ".join(around[0] + words + around[1])))
    expected = {(number, name, matched) for number, text in rows for name, matched in every_place(text, notices).items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license, r.matched_words) for r in find_licenses(docs, notices).collect()}
    assert found == expected
    assert 100 < len(found) < 300
