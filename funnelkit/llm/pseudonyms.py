"""Format-preserving pseudonyms for personal data in texts.

E-mail names, phone, card and identity numbers, network addresses and dates
are replaced by others of the same format.  Each is enciphered by a keyed
Feistel network over the values of its own format, so equal values get equal
pseudonyms in every document, different values different ones, and a holder of
the key can undo them.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?![\w-])"
IDENTITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
YEAR = r"(?:19|20)\d\d"
DATE = (
    rf"(?<![\w/.-])(?:{YEAR}-\d\d-\d\d|\d\d?/\d\d?/{YEAR}|\d\d?\.\d\d?\.{YEAR})(?:(?=[Tt]\d\d)|(?![\w/-]|\.\d))"
)
LOCAL = r"(?<!\w)(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]?\d{3}[ .-])\d{4}(?!\w)"
#: After a country code, digits in any groups; a space before other personal data ends the number.
ABROAD = (
    r"(?<!\w)\+(?:\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d"
    rf"(?:\d|[ .-](?!{'|'.join([ADDRESS, CARD, LOCAL, IDENTITY, DATE])})\d(?=\d)){{4,11}})(?!\w)"
)

PERSONAL = "|".join([EMAIL, ADDRESS, CARD, ABROAD, LOCAL, IDENTITY, DATE])

FIRST_DAY = "1900-01-01"
#: The days from 1900 to 2099 number 17 x 4297, the two halves of a date.
DAY_HALVES = (17, 4297)


def _keyed(key: str, *parts: Column) -> Column:
    """A 60-bit number that only the holder of ``key`` can predict."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def permuted(text: Column, radix: int, key: str, kind: str) -> Column:
    """Encipher a string of at most 20 digits of base ``radix`` into one of the same length."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))

    def turn(state: Column, i: Column) -> Column:
        size = F.length(state["a"])
        value = F.coalesce(F.conv(state["a"], radix, 10).cast("long"), F.lit(0))
        mask = _keyed(key, F.lit(kind), F.length(text), i, state["b"])
        total = F.conv(((value + mask) % F.pow(F.lit(radix), size).cast("long")).cast("string"), 10, radix)
        return F.struct(state["b"].alias("a"), F.lpad(F.lower(total), size, "0").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def check_digit(payload: Column) -> Column:
    """The Luhn digit that completes a string of digits."""
    digits = F.regexp_extract_all(F.reverse(payload), F.lit(r"(\d)"), 1)

    def weigh(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    total = F.aggregate(F.transform(digits, weigh), F.lit(0), lambda x, y: x + y)
    return ((10 - total % 10) % 10).cast("string")


def _laid_out(original: Column, chars: Column, pattern: str) -> Column:
    """``chars`` put in the places where ``original`` has characters of ``pattern``."""
    between = F.split(original, pattern, -1)
    return F.array_join(
        F.zip_with(
            between, F.regexp_extract_all(chars, F.lit("(.)"), 1), lambda x, y: F.concat(x, F.coalesce(y, F.lit("")))
        ),
        "",
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _number(value: Column, key: str) -> Column:
    digits = _digits(value)
    moved = permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, key, "card")
    card = F.concat(moved, check_digit(moved))
    is_card = (F.length(digits) >= 13) & ~value.startswith("+")
    return _laid_out(value, F.when(is_card, card).otherwise(permuted(digits, 10, key, "number")), r"\d")


def _email(value: Column, key: str) -> Column:
    name = F.lower(F.substring_index(value, "@", 1))
    blocks = F.regexp_extract_all(F.regexp_replace(name, "[^a-z0-9]", ""), F.lit("(.{1,20})"), 1)
    moved = F.array_join(F.transform(blocks, lambda x, i: permuted(x, 36, key, "name")), "")
    return F.concat(_laid_out(name, moved, "[a-z0-9]"), F.lit("@"), F.substring_index(value, "@", -1))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: F.lpad(F.conv(x, 10, 16), 2, "0"))
    moved = F.regexp_extract_all(permuted(F.array_join(octets, ""), 16, key, "address"), F.lit("(..)"), 1)
    return F.array_join(F.transform(moved, lambda x: F.conv(x, 16, 10)), ".")


def _day(value: Column) -> tuple[Column, Column]:
    """The date that ``value`` writes, null if there is none, and whether its month comes first."""
    parts = F.split(value, r"\D")
    day_first = F.concat_ws("-", parts[2], F.lpad(parts[1], 2, "0"), F.lpad(parts[0], 2, "0"))
    month_first = F.concat_ws("-", parts[2], F.lpad(parts[0], 2, "0"), F.lpad(parts[1], 2, "0"))
    iso, usual, other = (F.try_to_date(x, "yyyy-MM-dd") for x in (value, day_first, month_first))
    dashed = value.contains("-")
    return F.when(dashed, iso).otherwise(F.coalesce(usual, other)), ~dashed & usual.isNull()


def _date(value: Column, key: str) -> Column:
    """Another date in the same notation; days and months without leading zeros stay so."""
    small, large = DAY_HALVES
    mark = F.regexp_extract(value, r"\D", 0)
    day, is_month_first = _day(value)
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))

    def turn(state: Column, i: Column) -> Column:
        low = (state["b"] + _keyed(key, F.lit("low"), i, state["a"])) % large
        return F.struct(((state["a"] + _keyed(key, F.lit("high"), i, low)) % small).alias("a"), low.alias("b"))

    start = F.struct(F.floor(number / large).alias("a"), (number % large).cast("long").alias("b"))
    moved = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
        lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), (s["a"] * large + s["b"]).cast("int")),
    )
    bare = value.rlike(r"(?:^|\D)[1-9]\D")
    year = F.date_format(moved, "yyyy")
    month, date = (F.when(bare, F.date_format(moved, x)).otherwise(F.date_format(moved, x * 2)) for x in "Md")
    return (
        F.when(mark == "-", F.concat(year, mark, month, mark, date))
        .when(is_month_first, F.concat(month, mark, date, mark, year))
        .otherwise(F.concat(date, mark, month, mark, year))
    )


def is_personal(value: Column) -> Column:
    """Whether a match stands the test of its kind: a card's check digit, a date's place in the calendar."""
    digits = _digits(value)
    card = F.right(digits, F.lit(1)) == check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1))
    return F.when(value.rlike(f"^(?:{CARD})$"), card).when(value.rlike(f"^(?:{DATE})$"), _day(value)[0].isNotNull()).otherwise(True)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .otherwise(_number(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, count_column: str | None = "n_pseudonyms") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.

    Numbers of 13 to 19 digits without a valid check digit, dates that the
    calendar lacks and network addresses out of range are left alone.  A null text stays null and a text without personal data stays as
    it is; every row and every other column is kept.  ``count_column`` receives the number of
    replacements and takes the place of a column of that name; None leaves it out.
    """
    found = F.regexp_extract_all("text", F.lit(PERSONAL), 0)
    numbered = F.when(F.col("text").rlike(r"@|\d[^\n]{4,}\d"), found).otherwise(F.array().cast("array<string>"))
    rest = F.split("text", PERSONAL, -1)
    text = F.when(
        F.size(numbered) > 0,
        F.array_join(
            F.zip_with(
                rest, F.transform(numbered, lambda x: F.when(is_personal(x), pseudonym(x, key)).otherwise(x)), lambda x, y: F.concat(x, F.coalesce(y, F.lit("")))
            ),
            "",
        ),
    ).otherwise(F.col("text"))
    count = {count_column: F.size(F.filter(numbered, is_personal))} if count_column else {}
    return docs.withColumns({"text": text} | count)
