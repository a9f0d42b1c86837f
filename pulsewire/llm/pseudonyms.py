"""Replace personal data in texts by pseudonyms of the same format.

Each value is permuted within its format by a keyed Feistel network: a card
number becomes another valid card number, a date another date, an address
another address. Equal values get equal pseudonyms under one key, in every
document and every run, and different values of a kind stay different; without
the key they cannot be undone. All of it is built from Spark's own functions.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_WORD = r"(?:token|secret|password|passwd|api_?key|access_?key)"
_SECRET = r"[^\s\"',;<>]"
_NATIONAL = r"\d{3}(?<mark>[ .\-])\d{3}\k<mark>\d{4}"

# What is looked for, in this order where two begin at the same place.
PATTERNS = {
    "secret": rf"(?i:{_SECRET_WORD})[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?(?:{_SECRET}{{12,}}+|(?={_SECRET}*\d){_SECRET}{{6,}}+)",
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){0,8}\.[A-Za-z]{2,24}(?![A-Za-z])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "date": r"(?<![\d./\-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/]|[.\-]\d)",
    "national": rf"(?<![\dA-Za-z+.\-]){_NATIONAL}(?![\d\-]|\.\d)",
    "phone": r"(?<![\dA-Za-z+])(?:\+\d{1,3}[ .\-]?)?\(\d{2,4}\)[ .\-]?\d{3,4}[ .\-]?\d{3,4}(?!\d)|(?<![\dA-Za-z+])\+\d{1,3}(?:[ .\-]?\d{2,4}){3,5}(?!\d)",
    "social": r"(?<![\d\-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d\-])",
    "card": r"(?<![\d.\-])\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?!\d|[.\-]\d)",
}
# The look ahead skips most places of a text at once: inside words nothing begins.
ANY_PATTERN = r"(?=[\d+(]|(?<![A-Za-z0-9._%+\-])[A-Za-z._%\-])(?:" + "|".join(PATTERNS.values()) + ")"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _keyed_hash(key: str, message: Column) -> Column:
    """HMAC-SHA-512 of a string, in hex."""
    own = hashlib.sha512(key.encode()).digest().ljust(128, b"\0")
    inner, outer = (bytes(b ^ pad for b in own) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), message.cast("binary")), 512))), 512)


def permute(symbols: Column, sizes: Column, key: str, tweak: str) -> Column:
    """A keyed permutation of an array of numbers, each below its size in ``sizes``.

    Each round adds a keyed hash of one half to the other half, symbol by
    symbol. An array of one symbol is shifted by a keyed amount.
    """
    def added(target: Column, of: Column, source: Column, turn: Column) -> Column:
        # One hash serves 32 symbols.
        message = lambda part: F.concat_ws(",", F.lit(tweak), turn.cast("string"), part.cast("string"), F.size(target).cast("string"), source.cast("array<string>"))
        stream = F.transform(F.sequence(F.lit(0), F.floor(F.size(target) / 32).cast("int")), lambda part: _keyed_hash(key, message(part)))
        digit = lambda s, i: F.conv(F.substring(F.get(s, F.floor(i / 32).cast("int")), i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        return _let(stream, lambda s: F.zip_with(F.transform(target, lambda x, i: x + digit(s, i)), of, lambda x, n: x % n))

    def turned(x: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(F.when(odd, added(x["left"], x["left_of"], x["right"], turn)).otherwise(x["left"]).alias("left"),
                        F.when(odd, x["right"]).otherwise(added(x["right"], x["right_of"], x["left"], turn)).alias("right"),
                        x["left_of"].alias("left_of"), x["right_of"].alias("right_of"))

    def network(x: Column) -> Column:
        half = F.floor(F.size(x["symbols"]) / 2).cast("int")
        left, right = (lambda c: F.slice(c, F.lit(1), half)), (lambda c: F.slice(c, half + 1, F.size(c)))
        start = F.struct(left(x["symbols"]).alias("left"), right(x["symbols"]).alias("right"), left(x["sizes"]).alias("left_of"), right(x["sizes"]).alias("right_of"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned, lambda s: F.concat(s["left"], s["right"]))

    return _let(F.struct(symbols.alias("symbols"), sizes.alias("sizes")), network)


def _permute_characters(value: Column, ranges: list[tuple[str, str]], key: str, tweak: str) -> Column:
    """Permute the characters that lie in ``ranges``, each within its own; the others stay."""
    def of_range(c: Column, what: Callable[[int, int], int]) -> Column:
        out = F.lit(None).cast("int")
        for low, high in ranges:
            out = F.when(c.between(ord(low), ord(high)), F.lit(what(ord(low), ord(high)))).otherwise(out)
        return out

    first, size = (lambda c: of_range(c, lambda a, b: a)), (lambda c: of_range(c, lambda a, b: b - a + 1))

    def rebuilt(codes: Column) -> Column:
        moving = F.filter(codes, lambda c: first(c).isNotNull())
        new = permute(F.transform(moving, lambda c: c - first(c)), F.transform(moving, size), key, tweak)
        # Walk over the old characters; each one that moves takes the next new symbol.
        put = lambda s, c: F.struct(F.concat(s["text"], F.char(F.coalesce(first(c) + F.get(s["new"], s["used"]), c))).alias("text"),
                                    (s["used"] + first(c).isNotNull().cast("int")).alias("used"), s["new"].alias("new"))
        return F.aggregate(codes, F.struct(F.lit("").alias("text"), F.lit(0).alias("used"), new.alias("new")), put, lambda s: s["text"])

    return _let(F.transform(F.split(value, ""), F.ascii), rebuilt)


def _luhn_sum(digits: Column) -> Column:
    """The checksum of card numbers: 0 modulo 10 if a number is valid."""
    doubled = lambda d, i: F.when((F.length(digits) - i) % 2 == 0, F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)).otherwise(d.cast("int"))
    return F.aggregate(F.transform(F.split(digits, ""), doubled), F.lit(0), lambda s, x: s + x)


def _card(value: Column, key: str) -> Column:
    """Another valid card number with the same separators; the value itself if it is not valid."""
    def changed(new: Column) -> Column:
        digits = F.regexp_replace(new, r"\D", "")
        return F.concat(new, ((10 - _luhn_sum(F.concat(digits, F.lit("0"))) % 10) % 10).cast("string"))

    body = F.substring(value, F.lit(1), F.length(value) - 1)
    digits = F.regexp_replace(value, r"\D", "")
    valid = F.length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0) & ~digits.rlike(r"^(\d)\1*$")
    return F.when(valid, _let(_permute_characters(body, [("0", "9")], key, "card"), changed)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array_repeat(F.lit(256), 4), key, "address").cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    """Another day of the 400 years from 1800 on, in the same notation; the value itself if no such day exists.

    Days of that span are numbered 0 to 189 * 773 - 1.
    """
    year_first = value.rlike(r"^\d{4}")
    part = lambda i: F.element_at(F.split(value, r"[./\-]"), i)
    day_first = F.concat_ws("-", part(3), part(2), part(1)).try_cast("date")
    month_first = F.concat_ws("-", part(3), part(1), part(2)).try_cast("date")
    day = F.when(year_first, F.concat_ws("-", part(1), part(2), part(3)).try_cast("date")).otherwise(F.coalesce(day_first, month_first))
    mark = F.when(value.contains("."), ".").when(value.contains("/"), "/").otherwise("-")
    order = F.when(year_first, "$1-$2-$3").when(day_first.isNotNull(), "$3-$2-$1").otherwise("$2-$3-$1")
    notation = F.replace(order, F.lit("-"), mark)
    start = F.lit("1800-01-01").cast("date")

    def written(new: Column) -> Column:
        moved = F.date_add(start, F.get(new, F.lit(0)) * 773 + F.get(new, F.lit(1)))
        return F.regexp_replace(moved.cast("string"), F.lit(r"^(\d+)-(\d+)-(\d+)$"), notation)

    def changed(number: Column) -> Column:
        return _let(permute(F.array(F.floor(number / 773).cast("int"), number % 773), F.array(F.lit(189), F.lit(773)), key, "date"), written)

    number = F.datediff(day, start)
    return F.when(number.between(0, 189 * 773 - 1), _let(number, changed)).otherwise(value)


def _social(value: Column, key: str) -> Column:
    """Another valid number: areas are 001 to 899 but for 666, groups start at 01 and serials at 0001."""
    part = lambda i: F.split_part(value, F.lit("-"), F.lit(i)).cast("int")
    area = part(1) - F.when(part(1) > 666, 2).otherwise(1)
    written = lambda x: F.concat_ws("-", F.lpad((F.get(x, F.lit(0)) + F.when(F.get(x, F.lit(0)) >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
                                    F.lpad((F.get(x, F.lit(1)) + 1).cast("string"), 2, "0"), F.lpad((F.get(x, F.lit(2)) + 1).cast("string"), 4, "0"))
    return _let(permute(F.array(area, part(2) - 1, part(3) - 1), F.array(F.lit(898), F.lit(99), F.lit(9999)), key, "social"), written)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, whose kind its form tells."""
    letters = [("0", "9"), ("a", "z"), ("A", "Z")]
    hexadecimal = [("0", "9"), ("a", "f"), ("g", "z"), ("A", "F"), ("G", "Z")]
    digits = [("0", "9")]
    head = F.regexp_extract(value, rf"^(?i:{_SECRET_WORD})[\"']?\s*[=:]\s*[\"']?", 0)
    rest = lambda start: F.substring(value, F.length(start) + 1, F.length(value))
    local, country = F.substring_index(value, "@", 1), F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D))?", 0)
    return (F.when(head != "", F.concat(head, _permute_characters(rest(head), hexadecimal, key, "secret")))
            .when(value.contains("@"), F.concat(_permute_characters(local, letters, key, "email"), rest(local)))
            .when(value.rlike(f"^{PATTERNS['address']}$"), _address(value, key))
            .when(value.rlike(r"^\d{4}[/\-]\d\d[/\-]\d\d$|^\d\d[./]\d\d[./]\d{4}$"), _date(value, key))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(value, key))
            .when(value.rlike(f"^{_NATIONAL}$"), _permute_characters(value, digits, key, "phone"))
            .when(value.rlike(r"^[+(]"), F.concat(country, _permute_characters(rest(country), digits, key, "phone")))
            .otherwise(_card(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with each piece of personal data replaced; null stays null."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY_PATTERN), 0), lambda x: F.array(pseudonym(x, key)))
    between = F.transform(F.split(text, ANY_PATTERN, -1), lambda x: F.array(x))
    joined = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.array().cast("array<string>"))))
    return F.when(text.rlike(ANY_PATTERN), F.array_join(F.flatten(joined), "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms under ``key``.

    Found are e-mail addresses (the part before the @ changes), IPv4 addresses,
    telephone and social-security numbers, card numbers with a valid check
    digit, calendar dates of the years 1800 to 2199, and values assigned to a
    password, key or token, from 6 characters with a digit or from 12 without. Other columns, rows and text stay as they are.
    """
    return docs.withColumn("text", pseudonymised(F.col("text").cast("string"), key))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms for personal data; the key comes from PSEUDONYM_KEY, else it is a fixed one for trials."""
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet"), os.environ.get("PSEUDONYM_KEY", "trial key"))
