"""Pseudonyms for personal data that keep its format: equal values get equal pseudonyms everywhere.

A pattern finds candidates, which are then validated (a card number's check
digit, an address's octets, a date that exists).  A keyed Feistel network
permutes each value among all values of its format, so two values never share
a pseudonym, and the same value stays linked across documents and runs with
the same key.  Whoever has the key can undo it; without it the original can't
be told.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark setting that holds the secret key; set one of your own outside of tests.
KEY_SETTING = "spark.stayflow.pseudonymKey"
DEFAULT_KEY = "stayflow"
ROUNDS = 10

# Formats of personal data.  What they match is validated before it is replaced.
EMAIL = r"(?<![\w.+-])[\w.+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = "|".join([r"(?<!\d)(?:19|20)\d\d-\d\d-\d\d(?!\d)", *(rf"(?<!\d)(?<!\d{mark})\d\d?{mark}\d\d?{mark}(?:19|20)\d\d(?!{mark}?\d)" for mark in (r"\.", "/", "-"))])
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d){7,11}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
# Card numbers as they are printed, from every group of digits on: others may stand before or after them.
PRINTED_CARDS = [rf"(?<!\d)(?=(?:[3-6]|2[2-7])\d)(?=({groups})(?!\d))" for groups in (
    r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}")]
SECRET = r"(?<=(?i:token|secret|key|password) {0,2}[=:] {0,2}[\"']?)[0-9A-Fa-f]{32,64}(?![0-9A-Fa-f])"
ANY = "|".join([EMAIL, SECRET, IP_ADDRESS, DATE, SOCIAL_SECURITY, PHONE])  # cards are looked for between these
#: What a text must hold for any format to match: all but addresses with an @ and secrets have two digits with one separator between them at most.
HINT = r"@|\d[ .-]?\d|[0-9A-Fa-f]{32}"

# Days from 1900 to 2099, the dates that DATE finds: 17 * 4297.
FIRST_DAY, DAY_SIZES = "1900-01-01", (17, 4297)
#: Two of five moves miss the days after the 12th, so this many in a row never do.
MOST_MOVES = 60
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _keyed(key: str, kind: str, step: Column, value: Column) -> Column:
    """60 bits that depend on the key and all arguments."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permuted(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """The Feistel network on pairs of numbers below `sizes`: a struct (l, r). A permutation for each key and kind."""
    a, b = (F.lit(x).cast("bigint") if isinstance(x, int) else x.cast("bigint") for x in sizes)

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.struct(((s["l"] + _keyed(key, kind, i, s["r"])) % a).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), ((s["r"] + _keyed(key, kind, i, s["l"])) % b).alias("r")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r")), step)


def _bound(value: Column, use) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Digits (2 to 18 of them) permuted among all texts of as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    pair = permuted(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), (power(half), power(rest)), key, kind)
    return _bound(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def permuted_text(text: Column, alphabets: list[str], key: str, kind: str) -> Column:
    """Text whose characters are permuted within their alphabets; others stay. Its halves shift each other in turn."""

    def shifted(part: Column, by: Column, step: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            out = c
            for letters in alphabets:
                place = F.instr(F.lit(letters), c)
                moved = (place - 1 + _keyed(key, kind, F.concat_ws(".", step.cast("string"), i.cast("string")), by)) % len(letters) + 1
                out = F.when(place > 0, F.substring(F.lit(letters), moved.cast("int"), F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(part, ""), one), "")

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), half).alias("l"), text.substr(half + 1, F.length(text)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, lambda s, i: F.when(i % 2 == 1, F.struct(shifted(s["l"], s["r"], i).alias("l"), s["r"].alias("r"))).otherwise(
        F.struct(s["l"].alias("l"), shifted(s["r"], s["l"], i).alias("r"))), lambda s: F.concat(s["l"], s["r"]))


def _refilled(form: Column, digits: Column) -> Column:
    """`form` with its digits replaced by `digits`, in order."""
    start = F.struct(F.lit("").alias("s"), F.lit(1).alias("i"))
    return F.aggregate(F.split(form, ""), start, lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["s"], digits.substr(s["i"], F.lit(1))).alias("s"), (s["i"] + 1).alias("i"))).otherwise(
        F.struct(F.concat(s["s"], c).alias("s"), s["i"].alias("i"))), lambda s: s["s"])


def _replaced(text: Column, pattern: Column | str, found_by, between_by=lambda x: x) -> Column:
    """`text` with `found_by` applied to what the pattern matches and `between_by` to what is between."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda between, found: F.concat(
        between_by(between), F.when(found.isNull(), "").otherwise(found_by(found)))), "")


def _card(value: Column, key: str) -> Column:
    """The first digit (the network) stays, the last is the check digit of the others."""

    def made(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), permuted_digits(digits.substr(F.lit(2), F.length(digits) - 2), key, "card"))
        return _bound(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), lambda n: F.call_function("luhn_check", n))[0])

    return _bound(F.regexp_replace(value, r"\D", ""), lambda d: _refilled(value, made(d)))


def _cards(text: Column, key: str) -> Column:
    """`text` with pseudonyms for its card numbers, also where a run of digits holds more than the card."""
    valid = lambda found: F.filter(found, lambda c: F.call_function("luhn_check", F.regexp_replace(c, r"\D", "")))
    printed = valid(F.concat(*(F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in PRINTED_CARDS)))
    others = valid(F.regexp_extract_all(text, F.lit(CARD), F.lit(0)))
    cards = _bound(printed, lambda p: F.array_distinct(F.concat(p, F.filter(others, lambda c: ~F.exists(p, lambda x: F.contains(c, x))))))
    replaced = _bound(cards, lambda c: F.when(F.size(c) == 0, text).otherwise(
        _replaced(text, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(c, "|"), F.lit(r")(?!\d)")), lambda found: _card(found, key))))
    return F.when(text.rlike(CARD), replaced).otherwise(text)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted, a country code before them stays."""
    return _bound(F.regexp_replace(value, r"\D", ""), lambda d: _bound(F.greatest(F.lit(0), F.length(d) - 10), lambda code: _refilled(
        value, F.concat(d.substr(F.lit(1), code), permuted_digits(d.substr(code + 1, F.length(d)), key, "phone")))))


def _social_security(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001 are valid."""
    area, group, serial = (value.substr(a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    left = area - F.when(area > 666, 2).otherwise(1)
    pair = permuted(left, (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "social security")
    return F.when(valid, _bound(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", p["l"] + F.when(p["l"] >= 665, 2).otherwise(1), F.floor(p["r"] / 9999) + 1, p["r"] % 9999 + 1))).otherwise(value)


def _ip_address(value: Column, key: str) -> Column:
    def made(o: Column) -> Column:
        pair = permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], (65536, 65536), key, "ip address")
        return F.when(F.array_max(o) < 256, _bound(pair, lambda p: F.concat_ws(".", *(x.cast("string") for x in (
            F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))))).otherwise(value)

    return _bound(F.split(value, r"\.").cast("array<int>"), made)


def _date(value: Column, key: str) -> Column:
    """The day is permuted and written as before: year first, day first, or month first where only that is a date.

    Dates of the last kind are permuted among themselves: others would read as day first.
    """
    size, first = DAY_SIZES[1], F.lit(FIRST_DAY).cast("date")
    parts, mark = F.split(value, r"\D"), F.regexp_extract(value, r"\D", 0)

    def date(year: int, month: int, day: int) -> Column:
        return F.try_to_timestamp(F.concat_ws("-", parts[year], F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")), F.lit("yyyy-MM-dd")).cast("date")

    def moved(date: Column) -> Column:
        return _bound(F.datediff(date, first), lambda day: _bound(permuted(F.floor(day / size), day % size, DAY_SIZES, key, "date"), lambda p: F.date_add(first, (p["l"] * size + p["r"]).cast("int"))))

    def number(n: Column) -> Column:
        return F.when(value.rlike(r"\b\d\b"), n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))

    def made(d: Column) -> Column:
        moves = F.sequence(F.lit(1), F.when(d["order"] == "month", MOST_MOVES).otherwise(1))
        new = F.aggregate(moves, d["date"], lambda x, i: F.when((i > 1) & (F.dayofmonth(x) > 12), x).otherwise(moved(x)))
        return _bound(new, lambda n: F.when(d["order"] == "year", n.cast("string")).when(d["order"] == "day", F.concat(number(F.dayofmonth(n)), mark, number(F.month(n)), mark, F.year(n).cast("string")))
                      .otherwise(F.concat(number(F.month(n)), mark, number(F.dayofmonth(n)), mark, F.year(n).cast("string"))))

    read = lambda order, d: F.struct(F.lit(order).alias("order"), d.alias("date"))
    found = F.when(F.length(parts[0]) == 4, read("year", date(0, 1, 2))).when(date(2, 1, 0).isNotNull(), read("day", date(2, 1, 0))).otherwise(read("month", date(2, 0, 1)))
    return _bound(found, lambda d: F.when(d["date"].isNull(), value).otherwise(made(d)))


def _email(value: Column, key: str) -> Column:
    """Letters and digits of the name are permuted; the domain stays."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permuted_text(name, [LETTERS, LETTERS.upper(), DIGITS], key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str) -> Column:
    """Hex digits in the case they had: the same secret in upper case gets the same pseudonym in upper case. If cases are mixed, each letter keeps its own."""
    lower = permuted_text(F.lower(value), ["0123456789abcdef"], key, "secret")
    return F.when(value == F.lower(value), lower).when(value == F.upper(value), F.upper(lower)).otherwise(permuted_text(value, ["abcdef", "ABCDEF", DIGITS], key, "secret"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a text that matches one of the formats in `ANY`; the text itself if it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.instr(value, "@") > 0, _email(value, key)).when(value.rlike("^[0-9A-Fa-f]{32,64}$"), _secret(value, key))
            .when(whole(IP_ADDRESS), _ip_address(value, key)).when(whole(DATE), _date(value, key))
            .when(whole(SOCIAL_SECURITY), _social_security(value, key)).otherwise(_phone(value, key)))


def pseudonymise(documents: DataFrame, text_col: str = "text", key: str | None = None) -> DataFrame:
    """`documents` with pseudonyms for the personal data in their whole texts; all else stays as it is.

    `key` defaults to the session's setting `KEY_SETTING`.  NULL and empty
    texts stay.
    """
    key = key or documents.sparkSession.conf.get(KEY_SETTING, DEFAULT_KEY)
    text = F.col(text_col)
    replaced = _replaced(text, ANY, lambda found: pseudonym(found, key), lambda between: _cards(between, key))
    return documents.withColumn(text_col, F.when(text.rlike(HINT), replaced).otherwise(text))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table with pseudonyms for personal data."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"))
