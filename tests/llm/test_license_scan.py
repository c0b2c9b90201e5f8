"""The license scan against a plain search with Python's expressions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from candlecast.llm.license_rules import rules
from candlecast.llm.license_scan import PHRASES, SURE, document_licenses, scan_licenses
from odd_texts import ODD, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text: str | None) -> tuple:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    base = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    joined, found = f" {' '.join(words)} ", []
    for label, _, pattern, rank in rules():
        for m in re.finditer(f" (?:{pattern})(?= )", joined):
            start = joined[:m.start()].count(" ")
            found.append((start, -start - m.group().count(" "), rank, label))
    found.sort()
    kept = [p for i, p in enumerate(found) if not any(o[2] <= p[2] and o[1] <= p[1] for o in found[:i])]
    base_labels = {label for _, label in base}
    return (len(words), len(base), min((i for i, _ in base), default=None), max((i for i, _ in base), default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(base_labels | {p[3] for p in kept})),
            max([SURE[p[2]] for p in kept] + [SURE[-1] if base else 0.0]))


def example(pattern: str) -> str:
    """A text that a rule matches: options left out, the first of several choices taken, gaps filled."""
    text = re.sub(r"\.\{\d+,\d+\}", "some holder", pattern.replace(" ?", " ").replace("\\d", "3").replace("[cs]", "s").replace("[sz]", "s")
                  .replace("[a-z]*", "").replace("[a-z]+", "x").replace("\\w+", "x"))
    while "(" in text:
        text = re.sub(r"\(([^()|]*)[^()]*\)(\?|\*|\{0,\d\})?", lambda m: "" if m[2] else m[1], text)
    return re.sub(r"\w\?", "", text).strip()


TEXTS = ODD + [
    "Released under the MIT License.", "(mit-license) MIT\nLICENSE, mit license", "commit license; MIT licenses",
    "This work is licensed under the GNU General Public License, version 3. General public license!",
    "GNU Lesser General Public License v2.1 or the Apache License, Version 2.0", "SPDX-License-Identifier: LGPL-2.1-or-later",
    "Licensed under CC BY-NC 4.0. Accents: é mit licenseé", prose(1, 400) + " apache license " + prose(2, 400), "mit license " * 3000]


def scanned(spark, path, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.withColumn("labels", F.lit("clash")).withColumn("n_words", F.lit(-1)).write.parquet(f"{path}/documents.parquet")
    return [tuple(r) for r in document_licenses(spark, str(path)).orderBy("doc_id").collect()]


def test_scan_equals_a_plain_search(spark, tmp_path):
    short = [t for t in TEXTS if len(t or "") < 20_000]
    assert scanned(spark, tmp_path, short) == [(i, *expected(t)) for i, t in enumerate(short)]


def test_thousands_of_mentions_in_one_text(spark, tmp_path):
    assert scanned(spark, tmp_path, [TEXTS[-1]]) == [(0, 6000, 3000, 0, 5998, "mit", "mit", 0.6)]


def test_every_rule_passes_its_own_keywords(spark, tmp_path):
    texts = [example(pattern) for _, _, pattern, _ in rules()]
    for text, (_, keyword, pattern, _) in zip(texts, rules()):
        assert re.fullmatch(pattern, text) and keyword in text, (pattern, text)
    got = scanned(spark, tmp_path, texts)
    assert got == [(i, *expected(t)) for i, t in enumerate(texts)] and all(row[6] for row in got)


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "text string")).count() == 0
