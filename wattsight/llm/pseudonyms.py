"""Format-preserving pseudonyms for personal data in texts.

Each value found is replaced by another of the same format, by a keyed permutation: a Feistel
network whose round function is SHA-256. Equal values get equal pseudonyms in all documents, and
different values stay different. Card numbers stay valid by their check digit, dates stay dates and
addresses stay addresses. All of it is done by Spark's own expressions, and no rows are moved.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.sources.tables import read_table

ROUNDS = 6
KEY_SETTING = "spark.wattsight.pseudonymKey"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
IPV6 = (r"(?<![\w:.])[23Ff][0-9A-Fa-f]{3}:(?:(?:[0-9A-Fa-f]{1,4}:){6}[0-9A-Fa-f]{1,4}"
        r"|(?=[0-9A-Fa-f:]*::)(?!(?:[0-9A-Fa-f]*:){7})(?:[0-9A-Fa-f]{1,4}:){0,5}:?(?:[0-9A-Fa-f]{1,4}:){0,5}[0-9A-Fa-f]{1,4})(?![\w:])")
DATE = r"(?<![\d/-])(?:1[7-9]|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d/-])"
SLASH_DATE = r"(?<![\d/-])(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|[12]\d|3[01])/(?:1[7-9]|20)\d\d(?![\d/-])"
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
PHONE = (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
         r"|(?<![\w.+-])(?:1-)?[2-9]\d\d-\d{3}-\d{4}(?![\w-])|(?<![\w.+-])[2-9]\d\d\.\d{3}\.\d{4}(?![\w-]|\.\d)")
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
ASSIGNED = r"""["']?[ \t]{0,4}+[=:][ \t]{0,4}+"""
PASSWORD, TOKEN = "(?i:password)" + ASSIGNED, "(?i:token|api[_-]?key|secret[_-]?key)" + ASSIGNED
SECRET = (
    rf"""{PASSWORD}(?!{EMAIL})(?:["'][^"'\r\n]{{4,128}}+|[^\s"']{{4,128}}+)"""
    rf"""|{TOKEN}(?!{EMAIL})(?:["'][^\s"']{{8,256}}+|(?=[^\s"']{{0,255}}\d)[^\s"']{{8,256}}+)""")
NUMBERS = "|".join((PHONE, DATE, SLASH_DATE, SOCIAL, IPV4, IPV6, CARD))
# A look at the next sign spares most places the longer patterns.
PERSONAL = f"{EMAIL}|(?=[PpTtAaSs])(?:{SECRET})|(?=[0-9+(Ff])(?:{NUMBERS})|(?=[A-Z]{{2}})(?:{IBAN}|{ACCESS_KEY})"

# Country calling codes: 1 and 7, these of two figures, and all others of three.
COUNTRY_CODE = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

FIRST_DAY, DAYS = "1700-01-01", (189, 773)  # a calendar cycle of 400 years has 189 * 773 days


def drawn(key: str, turn: Column, value: Column) -> Column:
    """Pseudo-random hexadecimal digits that depend on the key, the round and a value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 256)


def shifted(text: Column, digits: Column) -> Column:
    """Move every letter and figure of ``text`` within its kind by two of the hexadecimal ``digits``."""

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digits, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        first = F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
        return F.coalesce(F.char(first + (F.ascii(c) - first + by) % F.when(first == 48, 10).otherwise(26)), c)

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def shifted_hex(text: Column, digits: Column) -> Column:
    """Add the first of the hexadecimal ``digits`` to those of ``text``, each by itself."""

    def moved(c: Column, i: Column) -> Column:
        value = F.conv(c, 16, 10).cast("int") + F.conv(F.substring(digits, i + 1, F.lit(1)), 16, 10).cast("int")
        return F.lower(F.conv((value % 16).cast("string"), 10, 16))

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permuted_text(text: Column, key: str, shift: Callable[[Column, Column], Column] = shifted) -> Column:
    """Permute the letters and figures of ``text``; each stays of its kind and all else stays in place."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, i: F.struct(s["b"].alias("a"), shift(s["a"], drawn(key, i, s["b"])).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: str, finish: Callable[[Column], Column]) -> Column:
    """Permute the pairs of numbers below ``sizes``; ``finish`` turns the new pair into the result."""

    def turn(s: Column, i: Column) -> Column:
        def added(x: Column, y: Column, size: int) -> Column:
            return (x + F.conv(F.substring(drawn(key, i, y), 1, 12), 16, 10).cast("long")) % size

        first = i % 2 == 1
        return F.struct(F.when(first, added(s["a"], s["b"], sizes[0])).otherwise(s["a"]).alias("a"),
                        F.when(first, s["b"]).otherwise(added(s["b"], s["a"], sizes[1])).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, finish)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of ``digits`` from the right, where places with ``place % 2 == doubled`` count double."""
    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + x)


def remainder_97(text: Column) -> Column:
    """Remainder by 97 of the number that ``text`` is when A stands for 10, B for 11 and so on."""
    def added(left: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (left * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), added)


def refilled(value: Column, signs: Column) -> Column:
    """``value`` with its letters and figures replaced by ``signs``, in order."""
    def filled(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^A-Za-z0-9]", ""))
        return F.when(c.rlike("[A-Za-z0-9]"), F.substring(signs, before + 1, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), filled), "")


def mail_pseudonym(value: Column, key: str) -> Column:
    """Permuted regardless of case; capitals stay where they are, and so does the last part of the domain."""
    ending = F.substring_index(value, ".", -1)
    body = F.substring(value, F.lit(1), F.length(value) - F.length(ending))
    new = F.split(permuted_text(F.lower(body), key), "")
    return F.concat(F.array_join(F.zip_with(F.split(body, ""), new, lambda old, c: F.when(old.between("A", "Z"), F.upper(c)).otherwise(c)), ""), ending)


def ipv4_pseudonym(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    return permuted_pair(
        octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key,
        lambda s: F.concat_ws(".", *[(x.cast("string")) for x in (
            F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256)]))


def ipv6_pseudonym(value: Column, key: str) -> Column:
    """Written in full, so that all notations of an address agree; the first group stays."""
    def groups(part: Column) -> Column:
        return F.transform(F.filter(F.split(F.lower(part), ":"), lambda g: g != ""), lambda g: F.lpad(g, 4, "0"))

    short = value.contains("::")
    head = groups(F.substring_index(value, "::", 1))
    tail = F.when(short, groups(F.substring_index(value, "::", -1))).otherwise(F.array().cast("array<string>"))
    digits = F.array_join(F.concat(head, F.array_repeat(F.lit("0000"), 8 - F.size(head) - F.size(tail)), tail), "")
    new = F.concat(F.substring(digits, 1, 4), permuted_text(F.substring(digits, 5, 28), key, shifted_hex))
    return F.concat_ws(":", *[F.substring(new, 4 * i + 1, 4) for i in range(8)])


def date_pseudonym(value: Column, form: str, key: str) -> Column:
    """Null if ``value`` is no date of this ``form``."""
    day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
    return permuted_pair(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key, lambda s: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (s["a"] * DAYS[1] + s["b"]).cast("int")), form))


def phone_pseudonym(value: Column, key: str) -> Column:
    """The number within its country is permuted, so that it is the same in all notations."""
    digits = F.regexp_replace(value, r"\D", "")
    country = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY_CODE, 1)).otherwise(
        F.substring(digits, F.lit(1), F.length(digits) - 10))
    return refilled(value, F.concat(country, permuted_text(F.substring(digits, F.length(country) + 1, F.length(digits)), key)))


def card_pseudonym(value: Column, key: str) -> Column:
    """With a new check digit; a number whose check digit is wrong stays as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    card = F.concat(body, ((10 - luhn_sum(body, 0) % 10) % 10).cast("string"))
    return F.when(luhn_sum(digits, 1) % 10 == 0, refilled(value, card)).otherwise(value)


def iban_pseudonym(value: Column, key: str) -> Column:
    """With new check digits; a number whose check digits are wrong stays as it is."""
    signs = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(signs, 1, 2), F.substring(signs, F.lit(5), F.length(signs))
    new = permuted_text(account, key)
    check = F.lpad((98 - remainder_97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    return F.when(remainder_97(F.concat(account, F.substring(signs, 1, 4))) == 1,
                  refilled(value, F.concat(country, check, new))).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value that ``PERSONAL`` matches."""
    label = F.regexp_extract(value, rf"""^(?:(?:{PASSWORD}|{TOKEN})["']?|AKIA)?""", 0)
    other = F.concat(label, permuted_text(F.substring(value, F.length(label) + 1, F.length(value)), key))
    kinds = (
        (EMAIL, mail_pseudonym(value, key)), (SECRET, other), (PHONE, phone_pseudonym(value, key)),
        (DATE, F.coalesce(date_pseudonym(value, "yyyy-MM-dd", key), value)),
        (SLASH_DATE, F.coalesce(date_pseudonym(value, "dd/MM/yyyy", key), date_pseudonym(value, "MM/dd/yyyy", key), value)),
        (IPV4, ipv4_pseudonym(value, key)), (IPV6, ipv6_pseudonym(value, key)), (CARD, card_pseudonym(value, key)),
        (IBAN, iban_pseudonym(value, key)))
    result = other
    for pattern, new in reversed(kinds):
        result = F.when(value.rlike(f"^(?:{pattern})$"), new).otherwise(result)
    return result


def session_key(spark: SparkSession) -> str:
    """The secret key in the setting ``spark.wattsight.pseudonymKey``, or a new random one if it is unset."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; other columns stay as they are.

    Whoever has the ``key`` can turn pseudonyms back. Found are e-mail, IPv4 and IPv6 addresses, phone, card, bank
    account and social security numbers, dates from 1700 to 2099, access keys, passwords, tokens and API keys.
    What only looks like a date, or fails the check of card and account numbers, is left alone. A date with slashes is read day first if
    it can be. Addresses in any case, and phone numbers, IPv6 addresses and dates in any notation, get the same
    pseudonym, each in its own notation. Null and empty texts stay.
    """
    text = F.col("text")
    rest, found = F.split(text, PERSONAL, -1), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    renamed = F.transform(found, lambda v: pseudonym(v, key))
    joined = F.array_join(F.flatten(F.zip_with(rest, renamed, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return docs.withColumn("text", F.when(text.rlike("[0-9@=:]") & text.rlike(PERSONAL), joined).otherwise(text))


def document_pseudonyms(spark: SparkSession, base: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return with_pseudonyms(read_table(spark, base, "documents").select("doc_id", "text"), session_key(spark))
