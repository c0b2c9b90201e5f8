"""Secrets in text: wide candidate search, then a random forest that removes false positives.

Every run of key characters that mixes letters and digits is a candidate, and so
is every value after a secret word, "=" or ":", whatever its characters.  The
forest judges its length, how its characters follow each other, how much of it is
made of dictionary words, whether it looks like a path, and the words before it.
It is trained on labelled findings; ``example_findings`` makes them from the
published shapes of keys and of what is commonly mistaken for them.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import uuid
from bisect import bisect_left
from itertools import pairwise

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed

LEAST_CHARS = 12
BEFORE_CHARS = 48
CANDIDATE = re.compile(r"[A-Za-z0-9_+/=.~-]*[0-9][A-Za-z0-9_+/=.~-]*")
# What is assigned to a name: up to the closing quote, or else to the next white space.
ASSIGNED = re.compile(r"""(?:[=:]|(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|bearer|credentials?)(?=[\s"'])(?:["']?\s*[=:]|\s+is\b)?)"""
                      r"""[ \t]*(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s"'=:][^\s"']*))""")
PART = re.compile(r"[=:]([^=:;,&\s]+)")
LOGIN_VALUE = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOGIN = re.compile(r"://[^\s/:@]*:$")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----", re.DOTALL)
SECRET_WORDS = re.compile(r"passw|pwd|secret|token|api_?-?key|auth|bearer|credential|private", re.I)
HARMLESS_WORDS = re.compile(r"sha\d*|md5|hash|commit|checksum|digest|uuid|guid|version|revision|example|order|isbn|build", re.I)
KNOWN_START = re.compile(r"AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk_live_|sk-|xox[abps]-|AIza|eyJ|SG\.|npm_")
# Words that names, paths and placeholders are made of.
WORDS = ("account address admin array backup build cache change client config content count create data default delete "
         "demo device document error event example example file final function group handler host image index input "
         "item key label language letter list local main manager message model module name network node number object "
         "option order output package page parser password path picture port product project public query record "
         "release report request result sample schema script section server service session setting source static "
         "status stream string summary system table target template temp test text time token type update user value "
         "version video view window worker your").split()
KINDS = ("upper", "lower", "digit", "other")


def kind(c: str) -> str:
    return "upper" if c.isupper() else "lower" if c.islower() else "digit" if c.isdigit() else "other"


def measures(value: str, before: str) -> list[float]:
    """The forest's inputs for one candidate and the text just before it."""
    kinds = [kind(c) for c in value]
    steps = list(pairwise(kinds))
    low = value.lower()
    covered = sum(len(w) * low.count(w) for w in WORDS if w in low)
    near = " ".join(before.split()[-3:])
    size = len(value)
    return [float(size), *(kinds.count(k) / size for k in KINDS), sum(a != b for a, b in steps) / max(1, len(steps)),
            len(set(value)) / size, min(1.0, covered / size), float(value.count("/") + value.count(".")),
            float(value.count("-") + value.count("_")), float(all(c in "0123456789abcdef" for c in low)),
            float(bool(KNOWN_START.match(value))), float(bool(SECRET_WORDS.search(near))),
            float(bool(HARMLESS_WORDS.search(near))), float(before[-1:] in ("=", ":", '"', "'")),
            float(bool(LOGIN.search(before)))]


def assigned(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Start and end of the values after a secret word, "=" or ":", and of the passwords of URLs.

    A value that holds further "=" or ":" is taken as a whole and in its parts.
    """
    logins = [m.span(1) for m in LOGIN_VALUE.finditer(text)] if "://" in text else []
    values = []
    for match in ASSIGNED.finditer(text):
        start, end = match.span(match.lastgroup)
        if match.lastgroup == "bare":
            parts = [m.span(1) for m in PART.finditer(text, start, end)]
            values += [(a, b) for a, b in parts if not text.startswith("//", a)]
            end = start + len(text[start:end].rstrip(".,;)]}>"))
        if end > start and not text.startswith("//", start):
            values.append((start, end))
    return values, logins


def covered(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a part of ``start`` to ``end`` lies in one of the sorted ``spans``, which don't overlap."""
    before = bisect_left(spans, (end,)) - 1
    return before >= 0 and spans[before][1] > start


def candidates(text: str) -> list[tuple[int, int, str, list[float]]]:
    """Start, end, value and measures of everything in ``text`` that could be a secret."""
    found = [(m.start(), m.end(), m[0], []) for m in PRIVATE_KEY.finditer(text)] if "PRIVATE KEY" in text else []
    closed = [(a, b) for a, b, _, _ in found]
    values, logins = assigned(text) if "=" in text or ":" in text or SECRET_WORDS.search(text) else ([], [])
    emails = [m.span() for m in EMAIL.finditer(text)] if "@" in text else []
    emails = [(a, b) for a, b in emails if not covered(logins, a, b) and not covered(closed, a, b)]
    taken = sorted(closed + emails)
    begun = {a for a, _ in logins}
    spans = {(a, b) for a, b in values if a not in begun} | set(logins)
    spans = {(a, b) for a, b in spans if not covered(taken, a, a + 1)}
    for a, b in sorted(spans):
        found.append((a, b, text[a:b], measures(text[a:b], text[max(0, a - BEFORE_CHARS):a])))
    digits = re.finditer("[0-9]", text)
    end = 0
    for digit in digits:
        at = digit.start()
        if at < end:
            continue
        start = at
        while start > end and CANDIDATE_CHARS[min(ord(text[start - 1]), 128)]:
            start -= 1
        match = CANDIDATE.match(text, start)
        end = match.end()
        first = start + max(match[0].rfind("=", 0, -2), -1) + 1 if "=" in match[0].rstrip("=") else start
        value = text[first:end].rstrip(".")
        if (len(value) >= LEAST_CHARS and any(c.isalpha() for c in value)
                and (first, first + len(value)) not in spans and not covered(taken, first, first + 1)):
            found.append((first, first + len(value), value, measures(value, text[max(0, first - BEFORE_CHARS):first])))
    return found


CANDIDATE_CHARS = [bool(re.match(r"[A-Za-z0-9_+/=.~-]", chr(c))) for c in range(128)] + [False]


def find_candidates(text: Column) -> Column:
    """Array of candidates per text.  A private key block has no measures, it needs no judgement."""
    @F.arrow_udf("array<struct<start: int, end: int, value: string, measures: array<double>>>")
    def find(texts: pa.Array) -> pa.Array:
        names = ("start", "end", "value", "measures")
        shape = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("measures", pa.list_(pa.float64()))])
        return pa.array([[dict(zip(names, c)) for c in candidates(t.as_py() or "")] for t in texts], pa.list_(shape))
    return find(text)


def example_findings(count: int = 4000, seed: int = 7) -> list[tuple[str, str, int]]:
    """Made-up labelled findings: value, text before it, and 1 for a secret or 0 for a look-alike."""
    draw = random.Random(seed)
    upper32, letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def some(alphabet: str, least: int, most: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.randint(least, most)))

    def words(joint: str) -> str:
        return joint.join(draw.choices(WORDS, k=draw.randint(2, 4))) + str(draw.randint(1, 9999))

    names = ["password", "secret", "token", "api_key", "auth", "pwd", "client_secret"]
    joints = ["=", " = \"", ": ", ":", "='", " "]
    prose = ["in the next part of ", "see also the ", "", "it was then that ", "und die ", "pour la "]
    secrets = [lambda: ("AKIA" + some(upper32, 16, 16), draw.choice(prose)),
               lambda: (draw.choice(["ghp_", "gho_", "sk_live_", "glpat-", "npm_", "AIza"]) + some(letters, 20, 36), draw.choice(prose)),
               lambda: (some("0123456789abcdef", 14, 64), draw.choice(prose) + draw.choice(names) + draw.choice(joints[:5])),
               lambda: (some(letters, 12, 48), draw.choice(prose) + draw.choice(names) + draw.choice(joints[:5]))]
    others = [lambda: (hashlib.sha1(some(letters, 9, 9).encode()).hexdigest(), draw.choice(["commit ", "sha1: ", "checksum ", "hash="])),
              lambda: (str(uuid.UUID(int=draw.getrandbits(128))), draw.choice(["uuid ", "id: ", *prose])),
              lambda: (words(draw.choice("-_./")), draw.choice(prose) + draw.choice([*names, "file", "see"]) + draw.choice(joints)),
              lambda: ("/".join(draw.choices(WORDS, k=4)) + f"/{draw.randint(1, 99)}.html", draw.choice(prose)),
              lambda: (some("0123456789", 10, 16) + draw.choice(["km", "eur", "kg", "th"]), draw.choice(prose)),
              lambda: (base64.b32encode(words("").encode()).decode().lower()[:14], "order "),
              lambda: (some("aeinorst", 9, 14) + some("0123456789", 1, 4), draw.choice(prose))]
    signs = letters + "!&$%#@*?^+-_"
    secrets += [lambda: (some(signs, 6, 20), draw.choice(prose) + draw.choice(names) + draw.choice(joints[:5])),
                lambda: (some(signs, 6, 24), draw.choice(prose) + draw.choice(["postgres", "mysql", "amqp", "https"]) + "://" + draw.choice(WORDS) + ":")]
    syllables = ["en", "the", "ra", "sol", "ti", "ver", "ion", "de", "ing", "mo", "que", "lich", "ar", "st"]
    others += [lambda: ("".join(draw.choices(syllables, k=draw.randint(1, 5))), draw.choice(prose) + draw.choice(WORDS) + draw.choice([": ", ":", "="])),
               lambda: (draw.choice(WORDS), draw.choice(prose) + draw.choice(names) + draw.choice([*joints, " "])),
               lambda: (some("0123456789", 1, 8), draw.choice(prose) + draw.choice(WORDS) + draw.choice([": ", ":", "="]))]
    rows = [(*draw.choice(secrets)(), 1) for _ in range(count // 2)]
    return rows + [(*draw.choice(others)(), 0) for _ in range(count - len(rows))]


def train_forest(spark: SparkSession, findings: list[tuple[str, str, int]]) -> PipelineModel:
    """A random forest over labelled findings, a bounded set that reviewers keep."""
    rows = [(measures(value, before), float(label)) for value, before, label in findings]
    training = spark.createDataFrame(rows, "measures array<double>, label double").select(
        array_to_vector("measures").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=1, probabilityCol="probability").fit(training)
    return PipelineModel([forest])


def scan_secrets(docs: DataFrame, forest: PipelineModel, threshold: float = 0.5, key: str = "doc_id") -> DataFrame:
    """Secrets in ``text``: the ``key`` column, start, end, secret and score, one row each.

    Null and empty texts have none; repeated rows repeat their findings.
    """
    found = docs.select(key, F.explode(find_candidates(F.col("text"))).alias("c")).select(key, "c.*")
    judged = forest.transform(found.where("size(measures) > 0").withColumn("features", array_to_vector("measures")))
    judged = judged.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
    return judged.select(key, "start", "end", F.col("value").alias("secret"), "score").union(
        found.where("size(measures) = 0").select(key, "start", "end", "value", F.lit(1.0)))


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span (start and end in characters); spans that overlap get one mark."""
    def passed(done: Column, span: Column) -> Column:
        more = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], more).otherwise(done["text"]).alias("text"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), passed,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame, forest: PipelineModel, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` where a secret was found; the same characters elsewhere stay.

    Findings depend on the text alone and return to it by its digest, so ids may be null or repeated.
    """
    digest = F.sha2("text", 256)
    found = scan_secrets(docs.select(digest.alias("__digest"), "text"), forest, key="__digest").groupBy(
        F.col("__digest").alias("__of")).agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    return docs.join(found, digest == F.col("__of"), "left").withColumn(
        "text", F.coalesce(without_spans(F.col("text"), F.col("__spans"), mark), "text")).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, judged by a forest trained on the example findings."""
    return scan_secrets(landed(spark, tables_dir, "documents"), train_forest(spark, example_findings()))
