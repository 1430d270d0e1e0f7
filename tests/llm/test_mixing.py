"""Source targets, document limits and repeatability of the mix."""

from conftest import data
from pyspark.sql import functions as F

from orderbase.llm.mixing import mix, mixed_sizes
from orderbase.llm.queries import source_mix


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = {s: w for s, w in weight.items() if s not in capped}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return {s: share.get(s, most * sizes[s]) for s in sizes}
        capped |= over


def test_targets_are_met(spark):
    for folder in ("sf0.01", "odd"):
        rows = source_mix(spark, data(folder)).collect()
        sizes, taken, largest = {}, {}, {}
        for r in rows:
            sizes[r.source] = sizes.get(r.source, 0) + r["size"]
            taken[r.source] = taken.get(r.source, 0) + r.taken
            assert r.taken <= 3 * r["size"] and r.taken % max(r["size"], 1) == 0
        for source, target in expected_targets(sizes).items():
            own = next(r for r in rows if r.source == source)
            assert abs(own.target - target) < 1e-6 * target + 1e-6 and own.source_size == sizes[source]
            assert abs(taken[source] - target) <= 0.02 * target + 5, (source, taken[source], target, largest)
    again = source_mix(spark, data("odd")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_odd_rows(spark):
    rows = [(i, "a", "w " * (i % 7 + 1)) for i in range(200)] + [(900, "b", "one two")]
    rows += [(901, None, "x y z"), (902, "c", None), (903, "c", ""), (904, "d", "word " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumnRenamed("source", "source")
    found = {r.doc_id: r for r in mixed_sizes(docs).collect()}
    assert len(found) == len(rows)
    assert found[901]["size"] == 2 and found[902]["size"] == found[903]["size"] == found[903].taken == 0
    assert found[900].target == found[900].taken == 6
    assert mixed_sizes(docs.limit(0)).count() == 0


def test_mixed_rows_are_whole_documents(spark):
    rows = [(i, "a" if i % 3 else "b", "w " * (i + 1), i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    copies = {r.doc_id: r.copies for r in mixed_sizes(docs).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    taken = [tuple(r) for r in mixed.collect()]
    assert sorted(taken) == sorted(r for r in rows for _ in range(copies[r[0]]))


def test_a_large_source_cut_to_a_few_percent_meets_its_target(spark):
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
        F.expr("repeat('w ', int(1 + id % 23))").alias("text"),
    )
    sums = mixed_sizes(docs, weights=(30, 1)).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"))
    for r in sums.collect():
        assert abs(r.taken - r.target) <= 12, r


def test_rows_without_an_id_meet_the_target(spark):
    rows = [(None, "a", f"text {i} " + "w " * (i % 9)) for i in range(400)] + [(i % 50, "b", f"{i % 80} w w") for i in range(400)]
    found = mixed_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 3)).collect()
    assert len(found) == len(rows)
    for source in "ab":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 12
