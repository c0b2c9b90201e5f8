"""Format-preserving pseudonyms for personal numbers and dates, as DataFrame and SQL functions only.

A value is read as a pair of integers, each below a fixed bound, and goes through
a keyed Feistel network on that pair.  The network is a permutation: equal values
get equal pseudonyms in every document and however they are punctuated, different
values stay different, and the result is again a valid value of the same format.

============  ==================================  =================================
kind          recognised by                       kept
============  ==================================  =================================
card number   13 to 19 digits, check digit        first digit; check digit is made anew
phone number  North American layout               country code, punctuation
abroad        + and another country code          country code, punctuation
IBAN          country, length and check digits    country, letters; check digits are made anew
IPv4 address  four numbers up to 255              dots
US social     three groups, valid first group     dashes
date          a real day, 2024-05-31 or 31/05/2024  century, order and separators
e-mail        address syntax                      domain, length and character classes
============  ==================================  =================================

Numbers in the North American layout that its plan does not assign, with a 0 or 1 first in the area
code or exchange, are permuted among themselves.

An e-mail name is not a number of bounded size; its characters are replaced from a
keyed digest of the address, so different short names can meet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": r"(?:[12]\d{3}-[01]\d-[0-3]\d|[0-3]\d/[01]\d/[12]\d{3})(?![\w/-])",
    "social": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "phone": r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]|[2-9]\d{2}(?=[2-9]))\d{3}[ .-]?\d{4}|\+1\d{10})(?!\w)",
    "abroad": r"\+[2-9]\d(?:[ ./()-]{0,2}\d){6,13}(?!\w)",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,7}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?!\w)",
    "card": r"\d(?:[ -]?\d){12,18}(?!\w)",
}
ANY = r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(PATTERNS.values()) + ")"
ROUNDS = 4  # each changes both halves


def quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def permuted(left: str, right: str, left_bound: str, right_bound: str, kind: str) -> str:
    """SQL for the struct (l, r) that the keyed network makes of two integers below their bounds."""
    def noise(half: str, side: str) -> str:
        return f"cast(conv(substr(sha2(concat_ws('|', secret, '{kind}{side}', i, {half}), 256), 1, 15), 16, 10) as bigint)"
    step = (f"transform(array(pmod(s.l + {noise('s.r', 'l')}, {left_bound})), "
            f"l -> named_struct('l', l, 'r', pmod(s.r + {noise('l', 'r')}, {right_bound})))[0]")
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)), "
            f"(s, i) -> {step})")


def bound(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def refilled(digits: str) -> str:
    """SQL that puts new digits in the places of the old ones in ``m``."""
    return bound("n", digits, "array_join(transform(sequence(1, length(m)), i -> if(substr(m, i, 1) between '0' and '9', "
                              "substr(n, length(regexp_replace(substr(m, 1, i), '[^0-9]', '')), 1), substr(m, i, 1))), '')")


def luhn(digits: str, start: int) -> str:
    """SQL for the check sum of a digit string; ``start`` is 1 where its last digit counts double."""
    value = f"cast(substr(reverse({digits}), k, 1) as int)"
    doubled = f"{value} * 2 - if({value} > 4, 9, 0)"
    return (f"aggregate(sequence(1, length({digits})), 0, (t, k) -> t + if(k % 2 = {start}, {doubled}, {value}))")


def card() -> str:
    size = "length(d)"
    half = f"cast(({size} - 2) / 2 as int)"
    new = permuted(f"substr(d, 2, {half})", f"substr(d, 2 + {half}, {size} - 2 - {half})",
                   f"cast(pow(10, {half}) as bigint)", f"cast(pow(10, {size} - 2 - {half}) as bigint)", "card")
    body = f"concat(substr(d, 1, 1), lpad(p.l, {half}, '0'), lpad(p.r, {size} - 2 - {half}, '0'))"
    whole = bound("b", body, f"concat(b, pmod(10 - {luhn('b', 1)} % 10, 10))")
    return f"if({luhn('d', 0)} % 10 = 0, {refilled(bound('p', new, whole))}, m)"


def phone() -> str:
    """Of the 1,000,000 pairs of area code and exchange, 800 * 800 are in the number plan and 360,000 are not."""
    planned = permuted("a - 200", "(e - 200) * 10000 + right(d, 4)", "800", "8000000", "phone")
    inside = bound("p", planned, "concat(p.l + 200, cast(p.r div 10000 as int) + 200, lpad(p.r % 10000, 4, '0'))")
    others = permuted("if(a < 200, a * 1000 + e, 200000 + (a - 200) * 200 + e)", "right(d, 4)", "360000", "10000", "unplanned")
    outside = bound("p", others, "concat(lpad(if(p.l < 200000, p.l div 1000, p.l div 200 - 800), 3, '0'), "
                                 "lpad(if(p.l < 200000, p.l % 1000, p.l % 200), 3, '0'), lpad(p.r, 4, '0'))")
    new = f"concat(left(d, length(d) - 10), if(a >= 200 and e >= 200, {inside}, {outside}))"
    return refilled(bound("a", "cast(substr(right(d, 10), 1, 3) as int)",
                          bound("e", "cast(substr(right(d, 10), 4, 3) as int)", new)))


def all_digits(digits: str, kind: str) -> str:
    """SQL for another string of as many digits, at least two."""
    half = f"cast(length({digits}) / 2 as int)"
    rest = f"(length({digits}) - {half})"
    new = permuted(f"left({digits}, {half})", f"right({digits}, {rest})", f"cast(pow(10, {half}) as bigint)",
                   f"cast(pow(10, {rest}) as bigint)", kind)
    return bound("p", new, f"concat(lpad(p.l, {half}, '0'), lpad(p.r, {rest}, '0'))")


def abroad() -> str:
    """Country codes have one digit (7), two, or three."""
    code = "length(regexp_extract(d, '^(7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})', 1))"
    return refilled(bound("c", code, bound("b", "substr(d, c + 1)", f"concat(left(d, c), {all_digits('b', 'abroad')})")))


def iban() -> str:
    def remainder(text: str) -> str:
        return bound("y", f"replace({text}, ' ', '')",
                     "aggregate(split(concat(substr(y, 5), left(y, 4)), ''), 0, (t, x) -> if(x = '', t, "
                     "(t * if(x between '0' and '9', 10, 100) + cast(conv(x, 36, 10) as int)) % 97))")
    unchecked = refilled("concat('00', b)")
    new = refilled(f"concat(lpad(98 - {remainder(unchecked)}, 2, '0'), b)")
    return f"if({remainder('m')} = 1, {bound('b', bound('w', 'substr(d, 3)', all_digits('w', 'iban')), new)}, m)"


def ip() -> str:
    new = permuted("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536", "ip")
    text = bound("p", new, "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)")
    return bound("o", "cast(split(m, '[.]') as array<int>)", f"if(array_max(o) < 256, {text}, m)")


def social() -> str:
    new = permuted("substr(d, 1, 3) - 1", "(substr(d, 4, 2) - 1) * 9999 + right(d, 4) - 1", "899", "99 * 9999", "social")
    text = bound("p", new, "concat_ws('-', lpad(p.l + 1, 3, '0'), lpad(p.r div 9999 + 1, 2, '0'), lpad(p.r % 9999 + 1, 4, '0'))")
    return f"if(substr(d, 1, 3) between '001' and '899' and substr(d, 4, 2) > '00' and right(d, 4) > '0000', {text}, m)"


def date() -> str:
    """A century has 36,525 = 75 * 487 days if its first year is a leap year, else 36,524 = 92 * 397."""
    style = "if(m like '%/%', 'dd/MM/yyyy', 'yyyy-MM-dd')"
    leap = "year(c) % 400 = 0"
    new = permuted(f"datediff(t, c) div if({leap}, 487, 397)", f"datediff(t, c) % if({leap}, 487, 397)",
                   f"if({leap}, 75, 92)", f"if({leap}, 487, 397)", "date")
    text = bound("p", new, f"date_format(date_add(c, cast(p.l * if({leap}, 487, 397) + p.r as int)), {style})")
    century = bound("c", "make_date(cast(year(t) div 100 * 100 as int), 1, 1)", text)
    return bound("t", f"cast(try_to_timestamp(m, {style}) as date)", f"if(t is null, m, {century})")


def email() -> str:
    shifted = " ".join(f"when x between '{a}' and '{z}' then char({ord(a)} + pmod(ascii(x) + k, {n}))"
                       for a, z, n in (("a", "z", 26), ("A", "Z", 26), ("0", "9", 10)))
    drawn = "cast(conv(substr(sha2(concat_ws('|', secret, lower(m), i div 16), 256), 1 + i % 16 * 4, 4), 16, 10) as int)"
    one = bound("x", "substr(m, i, 1)", bound("k", drawn, f"case {shifted} else x end"))
    return f"concat(array_join(transform(sequence(1, instr(m, '@') - 1), i -> {one}), ''), substr(m, instr(m, '@')))"


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Documents with every recognised value in ``text`` replaced, and the number of candidates as ``n_replaced``.

    What surrounds the values is left as it is.  Null texts stay null with no replacement.  An existing
    column ``n_replaced`` is overwritten.  Whoever knows ``secret`` can undo the permutations.
    """
    makers = {"email": email, "date": date, "social": social, "ip": ip, "phone": phone, "abroad": abroad, "iban": iban, "card": card}
    cases = " ".join(f"when m rlike {quoted('^(?:' + PATTERNS[k] + ')$')} then {make()}" for k, make in makers.items())
    key = hashlib.sha256(secret.encode()).hexdigest()
    new = bound("d", "regexp_replace(m, '[^0-9]', '')", f"case {cases} else m end").replace("secret", f"'{key}'")
    values = f"transform(regexp_extract_all(text, {quoted(ANY)}, 0), m -> {new})"
    gaps = f"split(text, {quoted(ANY)}, -1)"
    whole = f"array_join(zip_with({gaps}, {values}, (gap, v) -> concat(gap, coalesce(v, ''))), '')"
    replaced = f"regexp_count(text, {quoted(ANY)})"
    return (docs.withColumn("n_replaced", F.expr(f"coalesce({replaced}, 0)"))
                .withColumn("text", F.expr(f"if(n_replaced > 0, {whole}, text)")))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, secret: str = "corpus") -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonymise(landed(spark, tables_dir, "documents"), secret).select("doc_id", "text", "n_replaced")
