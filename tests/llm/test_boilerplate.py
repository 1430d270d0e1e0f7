"""Frequent lines and text measures against plain Python.  The pages are made up."""

import random
import re
from collections import defaultdict

from conftest import data

from orderbase.llm.boilerplate import remove_frequent_lines


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def measures(text):
    words = words_of(text)
    lines, places = [x for x in text.split("\n") if words_of(x)], defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def normal(line):
    # \W leaves the underscore, which is neither a letter nor a digit.
    return re.sub(r"[1-9]", "0", re.sub(r"[\W_]+", " ", line.lower()).strip())


def expected(rows, most_documents, most_share):
    """``rows`` are (doc_id, host, text)."""
    holders, sizes = defaultdict(set), defaultdict(int)
    for number, (doc_id, host, text) in enumerate(rows):
        sizes[host] += 1
        for line in (text or "").split("\n"):
            holders[host, normal(line)].add(("row", number) if doc_id is None else doc_id)
    out = []
    for doc_id, host, text in rows:
        text = text or ""
        kept = [
            x for x in text.split("\n")
            if not normal(x) or len(holders[host, normal(x)]) <= max(most_documents, most_share * sizes[host])
        ]
        found, cleaned = measures(text), "\n".join(kept)
        failed = found[0] < 50 or 100 * found[4] > 50 * found[0]
        left = len(words_of(cleaned))
        out.append((str(doc_id), *found, cleaned, text.count("\n") + 1 - len(kept) if text != cleaned else 0,
                    left, failed, not failed and 2 * left >= found[0]))
    return sorted(out)


def made_up_pages():
    rng = random.Random(11)
    notices = ["Home | About | Contact", "© 2024 All rights reserved", "Seite 3 von 9!", "&& ||"]
    for i in range(160):
        lines = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30))) for _ in range(rng.randrange(6))]
        for _ in range(rng.randrange(9)):
            notice = rng.choice(notices)
            lines.insert(rng.randrange(len(lines) + 1), rng.choice([notice, notice.upper() + " ", notice.replace("9", "8")]))
        yield (rng.choice([None, i, i // 2]), rng.choice(["a", "a", "b", None]), "\n".join(lines))
    for text in (None, "", " \n\x0b\n", "\n" * 50, "Same words here. " * 40, "x" * 200_000, "a b c d e " + "f g\n" * 3000):
        yield 900, "a", text
    for _ in range(20):
        yield 7, "b", "one document many times " * 10 + "\nHome | About | Contact"


def test_pages_match_plain_python(spark):
    rows = list(made_up_pages())
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, site string, text string, removed int, host string")
    found = remove_frequent_lines(docs, host="site", most_documents=8, most_share=0.1)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected(rows, 8, 0.1)


def test_whole_table(spark):
    docs = spark.read.parquet(data("odd") + "/documents.parquet")
    rows = [(r.doc_id, r.source, r.text) for r in docs.collect()]
    found = remove_frequent_lines(docs, most_documents=2, most_share=0)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected(rows, 2, 0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert remove_frequent_lines(docs).count() == 0
