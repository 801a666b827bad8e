"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Found values are replaced by others of the same format: digits stay digits, letters stay
letters, a card number keeps a valid check digit, a date stays a date, an address has four
octets. The replacement is a keyed Feistel permutation within the format, so it depends on the
value alone: equal values stay linked across documents, and different ones stay apart.

In each round, one half of the value's symbols moves on by amounts that a hash of the key and
the other half decides. Symbols may have different ranges: 10 for a digit, 26 for a letter,
256 for an octet; a day of the 400-year calendar cycle is two symbols of ranges 189 and 773.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
HEX = "[0-9a-fA-F]"
#: What each kind of value looks like. Checks that a pattern can't make follow in pseudonym().
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{64}|[0-9a-fA-F]{40}|[0-9a-fA-F]{32})(?![0-9A-Za-z])",
    "address": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9./-])(?:[12][0-9]{3}([-/.])[01][0-9]\1[0-3][0-9]|[0-3][0-9]([-/.])[01][0-9]\2[12][0-9]{3})(?![0-9]|[./-][0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\3[0-9]{4}\3[0-9]{4})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "identity": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "short card": r"(?<![0-9A-Za-z])[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![0-9A-Za-z])",
    "local phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
    "access key": r"(?<![0-9A-Za-z])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
    # In groups, the last one holds a digit, so that capitals that follow aren't taken for one.
    "bank account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?(?<=[0-9][0-9A-Z]{0,3}))(?![0-9A-Za-z])",
    "long address": rf"(?<![0-9A-Za-z:.])(?:[23]{HEX}{{3}}|[fF][c-fC-F]{HEX}{{2}})(?:(?::{HEX}{{1,4}}){{7}}|(?::{HEX}{{1,4}}){{0,5}}:(?::{HEX}{{1,4}}){{1,6}})(?![0-9A-Za-z:])",
}
ANY_KIND = "|".join(KINDS.values())
#: Holds for every text with a value of some kind, and is quick to rule out.
HINT = r"@|[0-9][0-9./() -]{5}|[0-9a-fA-F]{32}|A[KS]IA[0-9A-Z]{16}|[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}|:[0-9a-fA-F]{0,4}:"

CYCLE_DAYS = 146_097
CYCLE_START = "1800-01-01"
DAY_RANGES = (189, 773)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permuted(symbols: Column, key: str) -> Column:
    """The Feistel permutation of an array of (value, range) symbols; a range of 1 stays."""
    half = F.size(symbols) / 2

    def turn(state: Column, number: Column) -> Column:
        def moved(seed: Column) -> Column:
            def step(symbol: Column, place: Column) -> Column:
                amount = F.pmod(F.xxhash64(seed, place), symbol.range)
                moves = (place < half) == (number % 2 == 0)
                return F.struct(F.when(moves, F.pmod(symbol.value + amount, symbol.range)).otherwise(symbol.value).alias("value"), symbol.range.alias("range"))

            return F.transform(state, step)

        other = F.filter(state, lambda _, place: (place < half) != (number % 2 == 0))
        return let(F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), F.transform(other, lambda s: s.value.cast("string"))), 256), moved)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, turn)


def symbol(value: Column, size: Column | int) -> Column:
    return F.struct(value.cast("long").alias("value"), (size if isinstance(size, Column) else F.lit(size)).cast("long").alias("range"))


def permuted_text(text: Column, key: str, hexadecimal: bool = False) -> Column:
    """``text`` with its digits and letters permuted within their kind.

    A hexadecimal text is permuted as a number, colons aside, and keeps its letter case: where a digit becomes
    a letter, it is a capital if the text has capitals only.
    """
    code = F.ascii
    capitals = F.regexp_like(text, F.lit("^[0-9:]*[A-F][0-9A-F:]*$"))
    first = {10: ord("0"), 26: ord("a"), 27: ord("A")}

    def read(c: Column) -> Column:
        if hexadecimal:
            return F.when(c == ":", symbol(F.lit(0), 1)).otherwise(symbol(F.conv(c, 16, 10), 16))
        kind = F.when(c.between("0", "9"), symbol(code(c) - first[10], 10)).when(c.between("a", "z"), symbol(code(c) - first[26], 26))
        return kind.when(c.between("A", "Z"), symbol(code(c) - first[27], 26)).otherwise(symbol(F.lit(0), 1))

    def write(c: Column, s: Column) -> Column:
        if hexadecimal:
            digit = F.conv(s.value.cast("string"), 10, 16)
            return F.when(c == ":", c).when(capitals | c.between("A", "F"), digit).otherwise(F.lower(digit))
        start = F.when(c.between("0", "9"), first[10]).when(c.between("a", "z"), first[26]).otherwise(first[27])
        return F.when(s.range > 1, F.char(s.value + start)).otherwise(c)

    characters = F.split(text, "")
    return let(characters, lambda cs: F.array_join(F.zip_with(cs, permuted(F.transform(cs, read), key), write), ""))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a digit string whose last digit is doubled."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def check_digit(text: Column) -> Column:
    """The digit that completes a card number given without its last digit."""
    return F.pmod(-luhn_sum(F.regexp_replace(text, "[^0-9]", "")), F.lit(10)).cast("string")


def card(text: Column, key: str) -> Column:
    def replaced(body: Column) -> Column:
        new = let(permuted_text(body, key), lambda b: F.concat(b, check_digit(b)))
        return F.when(check_digit(body) == F.right(text, F.lit(1)), new).otherwise(text)

    return let(F.substring(text, F.lit(1), F.length(text) - 1), replaced)


def date(text: Column, key: str) -> Column:
    """The date's place in the calendar cycle permuted; what is no date of the cycle stays."""
    mark = F.regexp_extract(text, "([-/.])", 1)
    year_first = F.regexp_like(text, F.lit("^[0-9]{4}"))
    plain = F.regexp_replace(text, "[/.]", "-")
    day_first = F.concat_ws("-", F.right(plain, F.lit(4)), F.substring(plain, 4, 2), F.substring(plain, 1, 2))
    start = F.to_date(F.lit(CYCLE_START))

    def replaced(day: Column) -> Column:
        def written(s: Column) -> Column:
            new = F.date_add(start, (s[0].value * DAY_RANGES[1] + s[1].value).cast("int"))
            form = F.when(year_first, F.date_format(new, "yyyy-MM-dd")).otherwise(F.date_format(new, "dd-MM-yyyy"))
            return F.replace(form, F.lit("-"), mark)

        symbols = F.array(symbol(F.floor(day / DAY_RANGES[1]), DAY_RANGES[0]), symbol(day % DAY_RANGES[1], DAY_RANGES[1]))
        return F.when(day.between(0, CYCLE_DAYS - 1), let(permuted(symbols, key), written)).otherwise(text)

    iso = F.when(year_first, plain).otherwise(day_first)
    return let(F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), start), replaced)


def address(text: Column, key: str) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda o: symbol(o, 256))
    return F.array_join(F.transform(permuted(octets, key), lambda s: s.value.cast("string")), ".")


def remainder(text: Column) -> Column:
    """An account number's remainder by 97, its letters read as 10 to 35; spaces don't count."""

    def add(total: Column, c: Column) -> Column:
        number = F.when(c <= "9", F.ascii(c) - ord("0")).otherwise(F.ascii(c) - ord("A") + 10)
        return (total * F.when(c <= "9", 10).otherwise(100) + number) % 97

    return F.aggregate(F.split(F.replace(text, F.lit(" "), F.lit("")), ""), F.lit(0), add)


def bank_account(text: Column, key: str) -> Column:
    """The country stays and the check digits fit the new number."""
    country, body = F.left(text, F.lit(2)), F.substring(text, F.lit(5), F.length(text))
    checked = lambda b: F.concat(country, F.lpad((98 - remainder(F.concat(b, country, F.lit("00")))).cast("string"), 2, "0"), b)
    valid = remainder(F.concat(body, F.left(text, F.lit(4)))) == 1
    return F.when(valid, let(permuted_text(body, key), checked)).otherwise(text)


def kept_start(text: Column, pattern: str, key: str, hexadecimal: bool = False) -> Column:
    """``text`` permuted but for the start that ``pattern`` matches."""
    start = F.regexp_extract(text, pattern, 0)
    return let(start, lambda s: F.concat(s, permuted_text(F.substring(text, F.length(s) + 1, F.length(text)), key, hexadecimal)))


def email(text: Column, key: str) -> Column:
    """The part before the @ permuted; the domain stays."""
    return F.concat(permuted_text(F.substring_index(text, "@", 1), key), F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`ANY_KIND`; a value that fails its check stays."""

    def is_kind(kind: str) -> Column:
        # The lone value is all of the text, so looking around it always succeeds.
        pattern = KINDS[kind].replace(r"\3", r"\1") if kind == "card" else KINDS[kind]
        return F.regexp_like(value, F.lit(f"^(?:{pattern})$"))

    return (
        F.when(F.contains(value, F.lit("@")), email(value, key))
        .when(F.startswith(value, F.lit("+")), kept_start(value, r"^\+(?:[0-9]{1,3}(?=[ .(-])|[0-9])", key))
        .when(is_kind("secret"), permuted_text(value, key, hexadecimal=True))
        .when(is_kind("address"), address(value, key))
        .when(is_kind("date"), date(value, key))
        .when(is_kind("card") | is_kind("short card"), card(value, key))
        .when(is_kind("access key"), kept_start(value, "^A[KS]IA", key))
        .when(is_kind("bank account"), bank_account(value, key))
        .when(is_kind("long address"), kept_start(value, "^[^:]+", key, hexadecimal=True))
        .otherwise(permuted_text(value, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every found value replaced; null stays null, other texts stay as they are."""
    gaps, values = F.split(text, ANY_KIND, -1), F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0))
    joined = let(gaps, lambda g: F.concat(F.array_join(F.transform(values, lambda v, i: F.concat(g[i], pseudonym(v, key))), ""), F.element_at(g, -1)))
    return F.when(F.regexp_like(text, F.lit(HINT)), joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``text`` pseudonymised under the secret ``key``.

    All rows and columns stay, repeated ones and nulls included; only ``text`` changes.
    """
    return docs.withColumn("text", pseudonymised(F.col("text").cast("string"), key))
