"""PII formats: how each is detected, validated, decoded to a mixed-radix number and encoded back to text.

Every number with the same radices encodes a valid value with the same layout, so permuting it preserves the format.
"""

from __future__ import annotations

import re
import string
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    element_at,
    floor,
    format_string,
    get,
    instr,
    left,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    unhex,
    upper,
    when,
    zip_with,
)

from firstdose.llm.expressions import bind
from firstdose.llm.feistel import numeral

# A letter or digit is replaced by one of the same alphabet and case. ``UnicodeFormat`` derives alphabets for the rest.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

# Country calling codes with fixed-length national numbers, keyed by that length.
CALLING_CODES = {
    8: "45|47|65|852",
    9: "27|31|33|34|41|48|61|351|380|420",
    10: "1|7|30|44|52|90|91",
}

_END = r"(?![A-Za-z0-9])"
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = r"(?![A-Za-z0-9]|\.\d)"


@dataclass(frozen=True)
class Format:
    """A PII format whose letters and digits are replaced character for character.

    Attributes:
        pattern: a Java regex, matched at any position not preceded by an ASCII letter or digit.
        head, tail: regexes for the prefix and suffix of a value, which are left unchanged.
        alphabets: the character sets within which letters and digits are replaced.
    """

    kind: str
    pattern: str
    head: str = ""
    tail: str = ""
    alphabets: tuple[str, ...] = ALPHABETS

    _SYMBOL = "[0-9A-Za-z]"

    def pieces(self, match: Column) -> Column | None:
        """Split a match that may contain several values or extra text; null if it needs no splitting.

        Formats that never split their matches return ``None``.
        """
        return None

    def is_valid(self, value: Column) -> Column:
        """Check whether a pattern match is a valid value of this format."""
        return lit(True)

    def read(self, value: Column) -> Column:
        """Decode a valid value into mixed-radix numerals, ignoring case and separators."""
        return transform(self._symbols(self._part(value, 2)), self._as_numeral)

    def write(self, value: Column, numbers: Column) -> Column:
        """Return the value with its numerals replaced by ``numbers``."""

        def replace_symbols(body: Column) -> Column:
            return interleave(
                split(body, self._SYMBOL),
                zip_with(self._symbols(body), numbers, self._as_symbol),
            )

        return concat(
            self._part(value, 1),
            bind(self._part(value, 2), replace_symbols),
            self._part(value, 3),
        )

    def _as_numeral(self, symbol: Column) -> Column:
        alphabet = self._alphabet_of(lower(symbol))
        return numeral(instr(alphabet, lower(symbol)) - 1, F.length(alphabet))

    def _as_symbol(self, original: Column, index: Column) -> Column:
        replacement = substring(self._alphabet_of(lower(original)), index + 1, 1)
        return when(original == lower(original), replacement).otherwise(
            upper(replacement)
        )

    def _alphabet_of(self, symbol: Column) -> Column:
        return get(
            F.filter(
                lit(list(self.alphabets)), lambda alphabet: alphabet.contains(symbol)
            ),
            0,
        )

    @classmethod
    def _symbols(cls, text: Column) -> Column:
        return regexp_extract_all(text, lit(cls._SYMBOL), 0)

    def _part(self, value: Column, group_index: int) -> Column:
        return regexp_extract(
            value, rf"(?s)\A({self.head})(.*?)({self.tail})\z", group_index
        )


@dataclass(frozen=True)
class UnicodeFormat(Format):
    """A format that replaces every Unicode letter, mark and digit, in any script.

    For a character outside ``alphabets``, the alphabet is the characters of the same category in its block of 128 code
    points. The categories are digits, marks, cased letters and other letters.
    """

    _SYMBOL = r"[\p{L}\p{M}\p{N}]"

    def _as_numeral(self, symbol: Column) -> Column:
        folded = _fold_case(symbol)
        return bind(
            self._alphabet_of(folded),
            lambda alphabet: numeral(instr(alphabet, folded) - 1, F.length(alphabet)),
        )

    def _as_symbol(self, original: Column, index: Column) -> Column:
        folded = _fold_case(original)
        replacement = substring(self._alphabet_of(folded), index + 1, 1)
        return bind(
            replacement,
            lambda symbol: when(original == folded, symbol).otherwise(upper(symbol)),
        )

    def _alphabet_of(self, symbol: Column) -> Column:
        def categorise(char: Column) -> Column:
            has_uppercase = (_prevent_case_simplification(upper(char)) != char) & (
                _fold_case(_prevent_case_simplification(upper(char))) == char
            )
            return (
                when(
                    lit("".join(self.alphabets)).contains(char)
                    | (char != _fold_case(char)),
                    None,
                )
                .when(char.rlike(r"\p{N}"), "digit")
                .when(char.rlike(r"\p{M}"), "mark")
                .when(~char.rlike(r"\p{L}"), None)
                .when(has_uppercase, "cased")
                .otherwise("letter")
            )

        def to_char(code_point: Column) -> Column:
            return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

        block = transform(
            sequence(F.ascii(symbol).bitwiseAND(-128), F.ascii(symbol).bitwiseOR(127)),
            to_char,
        )
        categorised = transform(
            block,
            lambda char: struct(char.alias("symbol"), categorise(char).alias("kind")),
        )
        offset = F.ascii(symbol).bitwiseAND(127)
        same_category = bind(
            categorised,
            lambda entries: F.filter(
                entries, lambda entry: entry["kind"] == entries[offset]["kind"]
            ),
        )["symbol"]
        return coalesce(super()._alphabet_of(symbol), concat_ws("", same_category))


@dataclass(frozen=True)
class Phone(Format):
    """A telephone number of 7 to 15 digits."""

    def is_valid(self, value: Column) -> Column:
        return size(_extract_digits(value)).between(7, 15)


@dataclass(frozen=True)
class Card(Format):
    """A payment card number. The check digit is adjusted to preserve the original Luhn checksum.

    A number that fails the Luhn check is accepted only if its length is in ``mistyped_lengths``: it is then most likely
    a card number with a typo, and almost as sensitive.
    """

    mistyped_lengths: tuple[int, ...] = (16,)

    def pieces(self, match: Column) -> Column:
        """Split a run of more than four 4-digit groups, such as a year and a card number, at card boundaries.

        Overlapping candidates are ranked by consistent separators, then by a known issuer's first digit, then by the
        Luhn check.
        """
        last_start = floor(F.length(match) / 5).cast("int") - 3

        def extract_candidate(group: Column) -> Column:
            return substring(match, 5 * group + 1, 19)

        def score_candidate(card: Column) -> Column:
            checks = (
                ~(card.contains(" ") & card.contains("-")),
                card.rlike("^[3-6]"),
                self._luhn(card) == 0,
            )
            return array(*checks)

        def split_match(scores: Column) -> Column:
            def add_bounds(bounds: Column, group: Column) -> Column:
                is_best = get(scores, group) == array_max(F.slice(scores, group + 1, 4))
                is_disjoint = 5 * group >= element_at(bounds, -1)
                return when(
                    is_disjoint & is_best,
                    concat(bounds, array(5 * group, 5 * group + 19)),
                ).otherwise(bounds)

            return aggregate(
                sequence(lit(0), last_start),
                array(lit(0)).cast("array<int>"),
                add_bounds,
                split_at,
            )

        def split_at(bounds: Column) -> Column:
            ends = array_append(F.slice(bounds, 2, size(bounds)), F.length(match))
            return zip_with(
                bounds,
                ends,
                lambda start, end: substring(match, start + 1, end - start),
            )

        scores = transform(
            sequence(lit(0), last_start),
            lambda group: bind(extract_candidate(group), score_candidate),
        )
        return when(
            match.rlike(r"\A\d{4}(?:[ -]\d{4}){4,}+\z"), bind(scores, split_match)
        )

    def is_valid(self, value: Column) -> Column:
        return (self._luhn(value) == 0) | size(_extract_digits(value)).isin(
            *self.mistyped_lengths
        )

    def write(self, value: Column, numbers: Column) -> Column:
        def set_check_digit(pseudonym: Column) -> Column:
            check_digit = pmod(
                right(pseudonym, lit(1)).cast("int")
                + self._luhn(value)
                - self._luhn(pseudonym),
                10,
            )
            return overlay(pseudonym, check_digit.cast("string"), F.length(pseudonym))

        return bind(super().write(value, numbers), set_check_digit)

    @staticmethod
    def _luhn(value: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return (
            aggregate(
                transform(reverse(_extract_digits(value)), weight_digit),
                lit(0),
                lambda acc, x: acc + x,
            )
            % 10
        )


@dataclass(frozen=True)
class Iban(Format):
    """An international bank account number (IBAN). Its two check digits are recomputed."""

    def is_valid(self, value: Column) -> Column:
        return substring(value, 3, 2) == self._check_digits(value)

    def write(self, value: Column, numbers: Column) -> Column:
        return bind(
            super().write(value, numbers),
            lambda pseudonym: overlay(pseudonym, self._check_digits(pseudonym), 3),
        )

    @classmethod
    def _check_digits(cls, value: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            number = conv(char, 36, 10).cast("int")
            return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

        rearranged = concat(substr(value, lit(5)), left(value, lit(2)), lit("00"))
        return lpad(
            (98 - aggregate(cls._symbols(rearranged), lit(0), update_remainder)).cast(
                "string"
            ),
            2,
            "0",
        )


@dataclass(frozen=True)
class SocialSecurityNumber(Format):
    """A US Social Security number: an area from 1 to 899 (excluding 666), then a non-zero group and serial."""

    def is_valid(self, value: Column) -> Column:
        area = _extract_numbers(value)[0]
        return (array_min(_extract_numbers(value)) > 0) & (area < 900) & (area != 666)

    def read(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[index] - 1 for index in range(3))
        return array(
            numeral(area - (area >= 666).cast("int"), 898),
            numeral(group, 99),
            numeral(serial, 9999),
        )

    def write(self, value: Column, numbers: Column) -> Column:
        area, group, serial = (numbers[index] + 1 for index in range(3))
        formatted = format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )
        return replace(formatted, lit("-"), substring(value, 4, 1))


@dataclass(frozen=True)
class Ipv4Address(Format):
    """An IPv4 address of four octets up to 255. Each octet keeps its number of digits."""

    def is_valid(self, value: Column) -> Column:
        return array_max(_extract_numbers(value)) <= 255

    def read(self, value: Column) -> Column:
        def as_numeral(octet: Column) -> Column:
            return numeral(
                octet - self._least(octet),
                when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
            )

        return transform(_extract_numbers(value), as_numeral)

    def write(self, value: Column, numbers: Column) -> Column:
        def as_octet(original: Column, offset: Column) -> Column:
            return lpad(
                (self._least(original.cast("int")) + offset).cast("string"),
                F.length(original),
                "0",
            )

        return array_join(zip_with(split(value, r"\."), numbers, as_octet), ".")

    @staticmethod
    def _least(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


@dataclass(frozen=True)
class Ipv6Address(Format):
    """An IPv6 address of eight hex groups, or fewer with ``::``. Digits map to digits and letters to letters."""

    alphabets: tuple[str, ...] = (string.digits, "abcdef")

    def is_valid(self, value: Column) -> Column:
        return ~value.contains("::") | (regexp_count(value, lit("[^:]+")) < 8)


@dataclass(frozen=True)
class CalendarDate(Format):
    """A valid date from 1900 to 2099. It maps to the same replacement date in all of the ``layouts``.

    The pseudonym uses the first layout that matches the value. Reversing it restores the date, but possibly in a
    similar layout: "May 10" does not show whether the month is abbreviated or the day zero-padded.
    """

    layouts: tuple[str, ...] = ("yyyy-MM-dd",)

    _FIRST = date(1900, 1, 1)
    # The 73,049 days from 1900 to 2099, factored into two radices.
    _RADICES = (17, 4297)

    @classmethod
    def written_as(cls, *layouts: str) -> CalendarDate:
        """Build the format from layouts made of ``yyyy``, ``M`` to ``MMMM``, ``d``, ``dd`` and separators."""
        patterns = map(cls._pattern, layouts)
        return cls(
            "date",
            rf"(?=[\dA-S]){_NUMBER_START}(?:{'|'.join(patterns)})(?!\.?\d)",
            layouts=layouts,
        )

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).between(
            0, self._RADICES[0] * self._RADICES[1] - 1
        )

    def read(self, value: Column) -> Column:
        day, (high_radix, low_radix) = self._day_number(value), self._RADICES
        return array(
            numeral(floor(day / low_radix), high_radix),
            numeral(day % low_radix, low_radix),
        )

    def write(self, value: Column, numbers: Column) -> Column:
        new_date = date_add(
            lit(self._FIRST), numbers[0] * self._RADICES[1] + numbers[1]
        )
        return self._by_layout(value, lambda layout: date_format(new_date, layout))

    def _day_number(self, value: Column) -> Column:
        return datediff(
            self._by_layout(value, lambda layout: try_to_date(value, layout)),
            lit(self._FIRST),
        )

    def _by_layout(self, value: Column, func: Callable[[str], Column]) -> Column:
        branches = (
            when(value.rlike(f"^{self._pattern(layout)}$"), func(layout))
            for layout in self.layouts
        )
        return coalesce(*branches)

    @staticmethod
    def _pattern(layout: str) -> str:
        months = "January February March April May June July August September October November December".split()
        month_patterns = {
            "MMMM": f"(?:{'|'.join(months)})",
            "MMM": f"(?:{'|'.join(month[:3] for month in months)})",
        }
        fields = month_patterns | {
            "yyyy": r"\d{4}",
            "MM": r"\d\d",
            "M": r"\d\d?",
            "dd": r"\d\d",
            "d": r"[1-9]\d?",
        }
        return re.sub(
            "|".join([*fields, "."]),
            lambda match: fields.get(match[0]) or re.escape(match[0]),
            layout,
        )


@dataclass(frozen=True)
class DayFirstDate(Format):
    """An unambiguous day-first date such as 25/12/2020, where the day is greater than 12.

    It maps to another such date, because an ambiguous pseudonym could not be reversed. Pseudonyms for a date are
    therefore consistent only within this layout. A leap day maps to that of one of the 49 leap years from 1904 on.
    """

    _DAYS = tuple(
        f"{day}/{month:02}"
        for month in range(1, 13)
        for day in range(13, monthrange(1900, month)[1] + 1)
    )

    def is_valid(self, value: Column) -> Column:
        return try_to_date(value, "dd/M/yyyy").isNotNull()

    def read(self, value: Column) -> Column:
        day_month = format_string(
            "%d/%02d", _extract_numbers(value)[0], _extract_numbers(value)[1]
        )
        year_index = _extract_numbers(value)[2] - 1900
        day_index = array_position(self._days(), day_month) - 1
        leap_year_index = floor(year_index / 4) - 1
        leap_numerals = array(
            numeral(floor(leap_year_index / 7), 7), numeral(leap_year_index % 7, 7)
        )
        regular_numerals = array(
            numeral(year_index, 200), numeral(day_index, len(self._DAYS))
        )
        return when(value.rlike("^29/0?2/"), leap_numerals).otherwise(regular_numerals)

    def write(self, value: Column, numbers: Column) -> Column:
        leap_day = format_string("29/02/%d", 1904 + 4 * (7 * numbers[0] + numbers[1]))
        regular_day = format_string(
            "%s/%d", get(self._days(), numbers[1]), 1900 + numbers[0]
        )
        return when(value.rlike("^29/0?2/"), leap_day).otherwise(regular_day)

    def _days(self) -> Column:
        return split(lit(" ".join(self._DAYS)), " ")


_MAILBOX = r"\p{L}\p{M}\p{N}._%+\-"
_HOST = r"\p{L}\p{M}\p{N}\-"
_TOP_LEVEL_DOMAIN = r"\p{L}[\p{L}\p{M}]++"
_LOCAL_PART = rf"(?<![{_MAILBOX}])(?<![{_MAILBOX}]['’])[{_MAILBOX}][{_MAILBOX}'’]*+"
_EMAIL = rf"{_LOCAL_PART}@(?:(?:[{_HOST}]++\.(?=[{_HOST}]))++|[{_HOST}][{_HOST}.]*\.){_TOP_LEVEL_DOMAIN}"
_KEY_NAME = r"(?i:secret|token|(?:api|access|secret)[_-]?key)"
_SECRET_NAME = rf"(?:(?i:password|passwd|pwd)|{_KEY_NAME})"
_SECRET_LABEL = (
    rf"""{_SECRET_NAME}["']? ?(?:=|:(?= ?(?:(?!{_SECRET_NAME}:)[^\s\d])*+\d)) ?["']?"""
)
# Code that references a variable rather than a literal secret, such as token=config.access_token.
_VARIABLE_REFERENCE = rf"{_KEY_NAME} ?= ?[A-Za-z_]++(?:\.[A-Za-z_]++)++(?![^\s,;()\[])"
_KEY_PREFIX = r"A[KS]IA|gh[opsu]_"
# Four digits that start a card number, date or IPv6 address must not match as the end of the preceding number.
_NOT_OTHER_FORMAT_START = r"(?!\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4}|[-/]\d\d[-/]\d\d|:\p{XDigit}{0,4}:))"
_NATIONAL_PHONE = rf"0(?:\d\d {_NOT_OTHER_FORMAT_START}\d{{4}} \d{{4}}|\d{{3}} \d{{3}} \d{{4}}|\d{{4}} \d{{6}}|\d(?:[ .]\d\d){{4}})"
_NORTH_AMERICAN_PHONE = rf"(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-](?!{_NATIONAL_PHONE}))\d{{3}}[ .-]{_NOT_OTHER_FORMAT_START}\d{{4}}"
_TRUNK_PREFIX = r"(?: ?\(0\))?+"
# Calling codes have three digits, except for the shorter ones listed here.
_CALLING_CODE = rf"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{{1,3}}){_TRUNK_PREFIX}"
# A match that fails validation is left unchanged, so patterns must not consume the words and numbers after a value.
_NEXT_DIGIT = r"(?:(?:[ .-]?|[ .-]?\((?=\d{1,4}\)[ .-]?\d)|(?<=\(\d{1,4})\)[ .-]?)\d)"
_FIXED_LENGTH_PHONE = "|".join(
    rf"\+(?:{codes}){_TRUNK_PREFIX}{_NEXT_DIGIT}{{{length}}}"
    for length, codes in CALLING_CODES.items()
)
# Other numbers end at the group that reaches nine digits after the calling code, or at their last group if shorter.
_VARIABLE_LENGTH_PHONE = (
    rf"{_CALLING_CODE}(?:{_NEXT_DIGIT}{{9,12}}?| ?\d{{13}}|{_NEXT_DIGIT}{{4,8}})"
)
_INTERNATIONAL_PHONE = (
    rf"(?=\+)(?:{_FIXED_LENGTH_PHONE}|{_VARIABLE_LENGTH_PHONE})(?!-\d)"
)
_FOUR_DIGIT_GROUPS = (
    r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![A-Za-z0-9]|[./]\d|-\d\d?\b))*+"
)
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# The first group of a global, unique local or link-local address.
_IPV6_RANGE = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_IPV6 = (
    rf"{_IPV6_RANGE}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})"
)
_DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "M/d/yyyy"),
    *(
        "MMMM d, yyyy",
        "MMMM dd, yyyy",
        "MMM d, yyyy",
        "MMM dd, yyyy",
        "d MMMM yyyy",
        "d MMM yyyy",
    ),
)

DEFAULT_FORMATS = (
    UnicodeFormat("email", _EMAIL, tail=rf"\.{_TOP_LEVEL_DOMAIN}"),
    UnicodeFormat(
        "secret",
        rf"""(?=(?i:[psta]))(?!{_VARIABLE_REFERENCE}){_SECRET_LABEL}[^\s"']{{6,}}+""",
        head=_SECRET_LABEL,
    ),
    Format("secret", rf"(?:{_KEY_PREFIX})[A-Za-z0-9]{{16,}}+", head=_KEY_PREFIX),
    Iban("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN}){_END}", head="...."),
    Phone(
        "phone",
        rf"(?=[\d(+])(?:{_NORTH_AMERICAN_PHONE}|{_NATIONAL_PHONE}|{_INTERNATIONAL_PHONE}){_NUMBER_END}",
        head=rf"{_CALLING_CODE}|(?={_NATIONAL_PHONE}\z)0|",
    ),
    Card(
        "card",
        rf"(?=\d){_NUMBER_START}(?:\d{{13,19}}|{_FOUR_DIGIT_GROUPS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_NUMBER_END}",
        head=".",
        tail=".",
    ),
    SocialSecurityNumber(
        "ssn", rf"\d{{3}}(?:-\d\d-| \d\d {_NOT_OTHER_FORMAT_START})\d{{4}}{_END}"
    ),
    Ipv4Address("ip", rf"{_NUMBER_START}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_NUMBER_END}"),
    Ipv6Address("ip", rf"{_IPV6}{_NUMBER_END}", head="...."),
    CalendarDate.written_as(*_DATE_LAYOUTS),
    DayFirstDate(
        "date", rf"{_NUMBER_START}(?:1[3-9]|[23]\d)/\d\d/(?:19|20)\d\d(?!\.?\d)"
    ),
)


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate ``separators`` and ``values`` alternately, starting with a separator."""
    return concat_ws(
        "",
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
    )


def _fold_case(char: Column) -> Column:
    """Lowercase a letter only if uppercasing restores it. Leave all other characters unchanged."""
    lowercase = _prevent_case_simplification(lower(char))
    is_reversible = (
        (lowercase != char)
        & (upper(lowercase) == char)
        & concat(char, lowercase).rlike(r"^\p{L}{2}$")
    )
    return when(is_reversible, lowercase).otherwise(char)


def _prevent_case_simplification(text: Column) -> Column:
    """Wrap the text so that the optimiser cannot simplify upper(lower(x)) to upper(x), or lower(upper(x)) to lower(x)."""
    return concat_ws("", text)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<int>")
