"""Secrets in text, found through a trigram index and reported as spans.

Each rule's pattern is turned into a Boolean trigram query: any of several sets
of trigrams, one of which a matching text must hold in full.  The index lists,
for each trigram that some rule asks for, the documents holding it.  Intersecting
these lists leaves few documents to verify with the pattern itself.  Rules whose
pattern fixes no trigram are verified on every text.  All work on documents is
built-in Spark SQL; Python only analyses the patterns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.llm.staging import small, stage

_parse, _ops = re._parser.parse, re._constants


@dataclass(frozen=True)
class Rule:
    """A secret's ``kind``, its pattern, and the least length of the given group."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Reported in this order where spans start together.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")


def _literals(items) -> list[list[str]]:
    """Alternatives of a parsed pattern, each the literal runs that a match must hold.

    Runs are pieces of text between "\\0", which stands for anything.
    """
    found = [""]
    for op, value in items:
        if op is _ops.LITERAL:
            nexts = [chr(value)]
        elif op is _ops.SUBPATTERN:
            nexts = _literals(value[3])
        elif op is _ops.BRANCH:
            nexts = [x for branch in value[1] for x in _literals(branch)]
        elif op is _ops.IN and len(value) <= 8 and all(x[0] is _ops.LITERAL for x in value):
            nexts = [chr(x[1]) for x in value]
        elif op in (_ops.MAX_REPEAT, _ops.MIN_REPEAT) and value[:2] == (0, 1):
            nexts = ["", *_literals(value[2])]
        elif op in (_ops.MAX_REPEAT, _ops.MIN_REPEAT) and value[0] > 0:
            nexts = [f"{x}\0{x}" for x in _literals(value[2])]
        else:
            nexts = ["\0"]
        found = list(dict.fromkeys(a + b for a, b in product(found, nexts)))
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all trigrams of at least one set.

    Empty if some match may hold none, so the rule must be tried on every text.
    """
    sets = {
        frozenset(run[i : i + 3] for run in text.lower().split("\0") for i in range(len(run) - 2))
        for text in _literals(_parse(pattern))
    }
    if not all(sets):
        return []
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches without overlap: array of (start, kind_order, end), in code points.

    Splitting at the matches gives the text between them, and adding up lengths
    gives the positions.
    """
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["long"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        spans = F.when(x["part"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def _index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings of the wanted trigrams: one row per trigram and text that holds it."""
    low = texts.select("key", F.lower("text").alias("low"))
    held = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)])
    return low.select("key", F.explode(F.array_compact(held)).alias("trigram"))


def _candidates(texts: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """Texts that satisfy a rule's trigram query: ``key, kinds``."""
    spark = texts.sparkSession
    trigrams = sorted({t for sets in queries.values() for s in sets for t in s})
    wanted = [
        (trigrams.index(t), kind, number, len(s))
        for kind, sets in queries.items() for number, s in enumerate(sets) for t in s
    ]
    query = spark.createDataFrame(wanted, "trigram int, kind int, choice int, size int")
    return (
        stage(_index(texts, trigrams), "postings")
        .join(F.broadcast(query), "trigram")
        .groupBy("key", "kind", "choice", "size").agg(F.count_distinct("trigram").alias("held"))
        .where("held = size")
        .groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in each distinct text of ``docs``.

    Returns ``key, spans`` for texts with a secret.  ``key`` is ``text_key`` of the
    text; ``spans`` is an array of ``start, kind, end``, sorted, where ``kind``
    counts the rules from 0, positions are code points and ``end`` is exclusive.
    Null and empty texts hold no secret.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), "text").where("text <> ''")
    queries = {i: trigram_query(r.pattern) for i, r in enumerate(rules)}
    indexed = {i: q for i, q in queries.items() if q}
    found = []
    if indexed:
        candidates = small(stage(_candidates(texts, indexed), "candidates"))
        found.append(
            texts.join(candidates, "key").select("key", F.concat(*[
                F.when(F.array_contains("kinds", i), _spans(F.col("text"), rules[i], i))
                .otherwise(F.array()) for i in indexed
            ]).alias("spans"))
        )
    for i in queries.keys() - indexed.keys():
        # A run of the least length must occur at all before positions are worked out.
        rule = rules[i]
        run = rule.pattern[:-1] + f"{{{rule.least}}}" if re.fullmatch(r"\[[^]]+\]\+", rule.pattern) else rule.pattern
        found.append(
            texts.where(F.col("text").rlike(run)).select("key", _spans(F.col("text"), rule, i).alias("spans"))
        )
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    return (
        spans.where(F.size("spans") > 0)
        .select("key", F.explode("spans").alias("span")).distinct()
        .groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def text_key(text: Column) -> Column:
    """What equal texts share: 128 bits of two independent hashes."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("again"), text).alias("b"))


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the column ``secret_spans`` of ``find_secrets``; empty where there is none.

    Every row is kept, also repeated ones and those with null ids or texts.  A column
    of that name in ``docs`` is replaced.
    """
    found = small(stage(find_secrets(docs, rules), "secrets"), F.size("spans"))
    plain = docs.drop("secret_spans")
    joined = plain.join(
        found.select(F.col("key").alias("secret_key"), F.col("spans").alias("secret_spans")),
        text_key(plain["text"]) == F.col("secret_key"), "left",
    )
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return joined.select(*[plain[c] for c in plain.columns], F.coalesce("secret_spans", empty).alias("secret_spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each stretch of secrets in ``text`` replaced by ``mark``; other texts stay as they are."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    cleaned = F.aggregate(
        "secret_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
        lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1)),
    )
    text = F.when(F.size("secret_spans") > 0, cleaned).otherwise(F.col("text"))
    return with_secrets(docs, rules).withColumn("text", text).drop("secret_spans")
