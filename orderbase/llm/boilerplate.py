"""Remove lines that many documents of a host share, and documents left with little else.

Menus, notices and footers are repeated from page to page.  Every line is normalised and
hashed, and the documents that hold it are counted per host.  Lines above the limits are
taken out of the text, and a document that loses most of its words is rejected.  A few
measures of the text itself reject documents that are too short or repeat themselves.

Everything is Spark SQL.  A line counts once per document before anything is shuffled,
and only the places of removed lines travel back to the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.llm.staging import small, stage

#: A line is removed if more documents of its host than both of these hold it.
MOST_DOCUMENTS, MOST_SHARE = 10, 0.002
#: A document that keeps a smaller share of its words is rejected.
LEAST_LEFT = 0.5

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeat_words(said: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    def repeated(sorted_: Column) -> Column:
        same = F.filter(
            sorted_,
            lambda w, i: (w["hash"] == F.get(sorted_, i + 1)["hash"]) | (w["hash"] == F.get(sorted_, i - 1)["hash"]),
        )
        return _let(F.array_sort(F.transform(same, lambda w: w["at"])), covered)

    def of_windows(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(F.array_sort(placed), repeated))

    windows = F.transform(
        F.slice(said, 1, F.greatest(F.size(said) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(said, i + 1), F.get(said, i + 2)),
    )
    return _let(windows, of_windows)


def text_measures(text: Column) -> Column:
    """Counts that tell text from junk, all over the whole text, as one struct.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in three-word windows that occur twice or more.
    """
    lines = F.filter(F.split(text, "\n", -1), lambda line: _length_without(line, _BLANKS) > 0)
    return _let(words(text), lambda said: F.struct(
        F.size(said).cast("long").alias("n_words"),
        _length_without(text, _BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - _length_without(text, _SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        _repeat_words(said).cast("long").alias("n_repeat_words"),
    ))


def line_hashes(text: Column) -> Column:
    """A hash per line of ``text`` that ignores case, digits' values, punctuation and spacing; null for lines without letters or digits."""
    plain = F.translate(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "123456789", "000000000")
    return F.transform(F.split(plain, "\n", -1), lambda line: _let(F.trim(line), lambda s: F.when(s != "", F.xxhash64(s))))


def frequent_lines(docs: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """``host, line, documents`` for lines that too many distinct documents of the host hold.

    ``docs`` has ``doc_id, host, lines``.
    """
    # A row without an id is a document of its own.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("own")
    held = docs.select("host", "doc_id", own, F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
    counts = held.distinct().groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > most_documents)
    sizes = docs.groupBy("host").agg((F.count("*") * most_share).alias("most"))
    return counts.join(sizes, counts["host"].eqNullSafe(sizes["host"])).where("documents > most").select(
        counts["host"], "line", "documents"
    )


def remove_frequent_lines(
    docs: DataFrame,
    *,
    host: str = "source",
    most_documents: int = MOST_DOCUMENTS,
    most_share: float = MOST_SHARE,
    least_left: float = LEAST_LEFT,
    least_words: int = 50,
    most_repeated: float = 0.5,
) -> DataFrame:
    """Clean every text of lines frequent on its host, and judge what is left.

    ``docs`` needs ``doc_id``, ``text`` and the column that ``host`` names; other columns are
    ignored.  A line is frequent if more than ``most_documents`` documents, and more than
    ``most_share`` of the host's rows, hold it.  Returns one row per row: ``doc_id``, the counts
    of :func:`text_measures`, ``cleaned`` (the text without frequent lines), ``removed_lines``,
    ``left_words``, ``base_failed`` (under ``least_words`` words, or more than
    ``most_repeated`` of them repeated) and ``kept`` (sound, and at least ``least_left`` of the words are left).

    Null texts count as empty.  Rows without a host share one.  Rows that repeat an id are
    one document when lines are counted; those without an id are documents of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The row's content names it: equal texts of a host lose equal lines.
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), text.alias("text")).withColumn(
        "content", F.xxhash64("text")
    )
    lines = stage(rows.select("doc_id", "host", "content", line_hashes(F.col("text")).alias("lines")), "line-hashes")
    frequent = small(stage(frequent_lines(lines, most_documents, most_share), "frequent-lines"))
    placed = lines.select("host", "content", F.posexplode("lines").alias("at", "line")).where("line is not null")
    found = (
        placed.join(frequent, placed["host"].eqNullSafe(frequent["host"]) & (placed["line"] == frequent["line"]))
        .groupBy(placed["host"], "content").agg(F.array_sort(F.collect_set("at")).alias("removed"))
    )
    removed = small(stage(found, "removed-lines"), F.size("removed"))

    def without(text_lines: Column, gone: Column) -> Column:
        """The lines between each removed one and the next."""
        edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(text_lines)))
        return F.array_join(F.flatten(_let(edges, lambda e: F.transform(
            F.slice(e, 2, F.size(e)), lambda at, i: F.slice(text_lines, F.get(e, i) + 2, at - F.get(e, i) - 1)
        ))), "\n")

    cleaned = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        _let(F.split("text", "\n", -1), lambda text_lines: without(text_lines, F.col("removed")))
    )
    left = F.when(F.col("removed").isNull(), F.col("n_words")).otherwise(F.size(words(F.col("cleaned")))).cast("long")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = (
        rows.join(removed, rows["host"].eqNullSafe(removed["host"]) & (rows["content"] == removed["content"]), "left")
        .select("doc_id", "text", "removed", F.inline(F.array(text_measures(F.col("text")))))
        .withColumn("cleaned", cleaned)
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned",
        F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"), left.alias("left_words"), failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
    )
