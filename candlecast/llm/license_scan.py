"""License scan: ordered signature rules over whole texts, in SQL functions only.

A text that holds none of the rules' keywords is only counted.  The others are reduced to lower-case words joined
by single spaces, and each rule whose keyword they hold looks for its places.  A place inside another one
of the same or a stronger rank is dropped: "gnu general public license version 3" hides "general public license".
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.license_rules import rules
from candlecast.llm.storage import landed

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# How sure a license is whose strongest sign is a notice, a name with a version, or a bare name.
SURE = (1.0, 0.8, 0.6)


def keywords() -> list[str]:
    """Words of which every match of a rule or phrase holds one: the stem of "license", or the rule's own keyword."""
    def needed(pattern: str) -> str:
        shorter = re.sub(r"\((?:[^()]|\([^()]*\))*\)\?", "", pattern)
        return shorter if shorter == pattern else needed(shorter)
    return sorted({"licen" if "licen" in needed(pattern) else keyword for _, keyword, pattern, _ in rules()})


def names_license(words: Column) -> Column:
    """Whether a text of spaced words holds a keyword; short ones must be whole words."""
    return reduce(or_, [F.contains(words, F.lit(k if len(k) > 4 else f" {k} ")) for k in keywords()])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """All prefixes of an array combined by ``step``, in rounds that double how far back each entry has looked."""
    distances = F.array(*[F.lit(1 << k) for k in range(31)])
    return let(values, lambda all_: F.aggregate(
        F.filter(distances, lambda d: d < F.size(all_)), all_, lambda seen, d: F.concat(
            F.slice(seen, F.lit(1), d),
            F.zip_with(F.slice(seen, d + 1, F.size(seen)), F.slice(seen, F.lit(1), F.size(seen) - d), step))))


def words_in(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def places(words: Column, pattern: Column) -> Column:
    """First word and word after the last one of every match in ``words``, where each word follows a space."""
    def placed(pieces: Column) -> Column:
        last = F.size(pieces) - 1
        starts = F.slice(running(F.transform(pieces, words_in), lambda a, b: a + b), F.lit(1), last)
        return F.zip_with(starts, F.slice(pieces, F.lit(2), last), lambda start, piece: F.struct(
            start.cast("long").alias("start"),
            (start + words_in(F.substring_index(piece, "\x02", 1))).cast("long").alias("end")))
    return let(F.split(F.regexp_replace(words, pattern, F.lit("\x01$0\x02")), "\x01"), placed)


def spaced(pattern: str) -> str:
    return f" (?:{pattern})(?= )"


def labelled(found: Column, label: str) -> Column:
    return F.transform(found, lambda p: p.withField("label", F.lit(label)))


def signatures(words: Column) -> Column:
    """Every rule's places in the order of the text, longer and stronger ones first."""
    known = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("label", "keyword", "pattern", "rank"), (a, b, spaced(c), d))])
                      for a, b, c, d in rules()])
    tried = F.filter(known, lambda r: F.contains(words, r["keyword"]) & F.rlike(words, r["pattern"]))
    return F.array_sort(F.flatten(F.transform(tried, lambda r: F.transform(places(words, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["end"]).alias("back"), r["rank"].alias("rank"), r["label"].alias("label"))))))


def outermost(found: Column) -> Column:
    """Drop places inside an earlier one of the same or a stronger rank."""
    def reach(rank: int) -> Column:
        ends = F.transform(found, lambda p: F.when(p["rank"] <= rank, -p["back"]).otherwise(F.lit(0).cast("long")))
        return running(ends, lambda a, b: F.greatest(a, b))
    return let(F.array(*map(reach, range(len(SURE)))), lambda reached: F.filter(
        found, lambda p, i: (i == 0) | (F.get(F.get(reached, p["rank"]), i - 1) < -p["back"])))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` (places of the plain names) and ``licenses`` (places of the signatures).

    A place has start, end (in words) and label, a license also its rank.  Null and empty texts have no words and no places.
    Only ``text`` is read; all columns and rows stay.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS, " "))
    counted = docs.withColumn("__plain", plain).withColumn("n_words", F.when(F.col("__plain") == "", 0).otherwise(
        words_in(F.col("__plain")) + 1).cast("long"))
    words = counted.withColumn("__all", F.concat(F.lit(" "), "__plain", F.lit(" "))).withColumn(
        "__words", F.when(names_license(F.col("__all")), F.col("__all"))).drop("__plain", "__all")
    phrases = F.concat(*[labelled(places(F.col("__words"), F.lit(spaced(phrase))), label) for label, phrase in PHRASES.items()])
    found = words.select("*", phrases.alias("phrases"), signatures(F.col("__words")).alias("__found"))
    return found.withColumn("licenses", F.transform(outermost(F.col("__found")), lambda p: F.struct(
        p["start"].alias("start"), (-p["back"]).alias("end"), p["label"].alias("label"), p["rank"].alias("rank")))).drop("__words", "__found")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document.

    Columns: doc_id, n_words, n_base (places of the plain names "mit license", "apache license" and "general public
    license"), first_word and last_word (where the first and the last of them start; null without one), base_labels,
    labels (those and the signatures' ones; both sorted and joined by commas) and score (how sure the surest sign is).
    """
    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licenses(landed(spark, tables_dir, "documents"))
    base, own = F.coalesce("phrases", F.array()), F.coalesce("licenses", F.array())
    sure = F.array(*map(F.lit, SURE))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"), listed(base["label"]).alias("base_labels"),
        listed(F.concat(base["label"], own["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform(own["rank"], lambda r: F.get(sure, r))),
                   F.when(F.size(base) > 0, SURE[-1]), F.lit(0.0)).alias("score"))
