"""Revisit resolution against a plain scan of the captures."""

import random

from pyspark.sql import functions as F

from orderbase.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at long, kind string, headers map<string,string>, body string"


def test_canonical_addresses(spark):
    same = ["http://www.Example.org/a/?b=2&a=1#top", "https://example.org:443/a?a=1&b=2&utm_source=x", "example.org/a/?ref=q&a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in same], "url string").select(canonical_url(F.col("url"))).collect()
    assert {r[0] for r in rows} == {"example.org/a?a=1&b=2"}


def test_latest_earlier_response(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        page = "a.org/hot" if i % 3 == 0 else f"a.org/{rng.randrange(40)}"
        kind = rng.choice(["response", "revisit", "revisit", "other"])
        rows.append((i, page, rng.randrange(200), kind, {"ETag": f"W/{i % 2}" if i % 5 else f"{i % 2}"}, f"body {i}" if kind == "response" else None))
    expected = {}
    for i, page, at, kind, headers, _ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[3] == "response" and r[1] == page and r[2] <= at]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            if last is None:
                expected[i] = ("no response", None, None)
            elif last[4]["ETag"][-1] == headers["ETag"][-1]:
                expected[i] = ("resolved", last[0], last[5])
            else:
                expected[i] = ("changed", None, None)
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: (r.outcome, r.response_id, r.body) for r in found} == expected and len(found) == len(expected)


def test_headers_and_odd_rows(spark):
    rows = [
        (1, "a.org", 1, "response", {"Content-Length": "5", "Age": "1", "Last-Modified": "x"}, "hello"),
        (2, "a.org", 2, "revisit", {"content-length": "0", "age": "2", "Last-Modified": "x", "Vary": "q"}, None),
        (3, None, 2, "revisit", None, None), (4, "a.org", None, "revisit", {"Age": "9"}, None), (5, None, 1, "response", None, "lost"),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].headers == {"content-length": "5", "age": "2", "last-modified": "x", "vary": "q"}
    assert found[2].body == "hello"
    assert {i: r.outcome for i, r in found.items()} == {2: "resolved", 3: "no response", 4: "no response"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_missing_ids(spark):
    tag = {"ETag": "1"}
    rows = [(1, "a.org", 1, "response", tag, "x")] * 2 + [(2, "a.org", 2, "revisit", tag, None)] * 2
    rows += [(None, "a.org", 3, "revisit", tag, None)] * 4 + [(None, None, 3, "revisit", tag, None)] * 2
    found = sorted(str(tuple(r)[:3]) + str(r.body) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect())
    expected = ["(2, 1, 'resolved')x"] * 2 + ["(None, 1, 'resolved')x"] * 4 + ["(None, None, 'no response')None"] * 2
    assert found == sorted(expected)
