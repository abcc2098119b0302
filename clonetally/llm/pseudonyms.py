"""Format-preserving pseudonymisation of PII, using a keyed Feistel network made of Spark built-in functions.

A valid value is encoded as mixed-radix digits, permuted, and written back in its original format. A pseudonym is
therefore a valid value of the same kind, equal values get equal pseudonyms across documents without a lookup
table, distinct values never collide, and the mapping can be reversed with the key.
"""

import hmac
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.llm.expressions import let, find_matches, replace_matches

FEISTEL_ROUNDS = 10
ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{Nd}"
LOCAL_PART_CHARS = f"{ALPHANUMERIC_CHARS}._%+-"
# Inclusive ranges for the digits, the Latin letters, the CJK unified ideographs and the Hangul syllables.
ALPHABET_RANGES = ("09", "az", "一龥", "가힣")
# A country code has three digits unless it is one of these; a bracketed trunk prefix may follow it.
COUNTRY_CODE_PATTERN = r"\+(?>7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)(?: ?\(0\))?+"
# Country codes grouped by the maximum length of their national numbers.
COUNTRY_CODES_BY_MAX_DIGITS = {
    8: (45, 47, 65),
    9: (27, 31, 32, 33, 34, 36, 40, 41, 46, 48, 61, 351, 353, 380, 420, 972),
    10: (7, 20, 30, 44, 52, 64, 81, 82, 90, 91, 92, 234),
    11: (39, 49, 55, 86),
}
# A number must not be part of a word or of a longer dotted number, though a time may follow it after a T.
NUMBER_START = r"(?=[\d+(])(?<![A-Za-z\d])(?<!\d\.)"
NUMBER_END = r"(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))"

Permutation = Callable[[Column, Column], Column]


def feistel_permute(
    digits: Column, radices: Column, key: str, reverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of mixed-radix digits.

    The two halves are the even and the odd indices. Rounds alternate between them, shifting one half modulo its radices
    by offsets derived from the SHA-256 of the key, the round number, the radices and the other half.
    """

    def apply_round(bases: Column, state: Column, round_no: Column) -> Column:
        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            offset = F.pmod(F.xxhash64(digest, index), bases[index]) * (
                -1 if reverse else 1
            )
            return F.when(
                index % 2 == round_no % 2,
                F.pmod(digit + offset, bases[index]).cast("int"),
            ).otherwise(digit)

        fixed_half = F.filter(state, lambda _, index: index % 2 != round_no % 2)
        message = F.concat_ws(
            ":",
            F.lit(key),
            *(part.cast("string") for part in (round_no, bases, fixed_half)),
        )
        return let(
            F.sha2(message, 256),
            lambda digest: F.transform(state, partial(shift_digit, digest)),
        )

    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=reverse))
    return let(
        radices,
        lambda bases: F.aggregate(
            rounds, digits.cast("array<int>"), partial(apply_round, bases)
        ),
    )


def _extract_numbers(value: Column, pattern: str) -> Column:
    return find_matches(value, pattern).cast("array<int>")


def _replace_numbers(value: Column, pattern: str, numbers: Column) -> Column:
    return replace_matches(value, pattern, numbers.cast("array<string>"))


def _luhn_terms(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        return (
            F.when((F.size(digits) - index) % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.transform(digits, compute_term)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _pseudonymise_card(value: Column, permute: Permutation) -> Column:
    """Replace a Luhn-valid card number with another from the same card network.

    In a 16-digit number, each group of four keeps its Luhn checksum. Combined with an adjacent number, a pseudonym
    therefore passes the check only where the original did.
    """

    def replace_digits(digits: Column) -> Column:
        group_size = F.when(F.size(digits) == 16, 4).otherwise(F.size(digits))
        prefix_len = F.when(digits[0] == 2, 2).otherwise(1)
        radices = F.transform(
            digits,
            lambda _, index: F.when(
                (index < prefix_len) | ((index + 1) % group_size == 0), 1
            ).otherwise(10),
        )
        permuted = permute(
            F.zip_with(digits, radices, lambda digit, radix: digit % radix), radices
        )

        def with_check_digits(new_digits: Column) -> Column:
            luhn_deltas = F.zip_with(
                _luhn_terms(digits),
                _luhn_terms(new_digits),
                lambda before, after: before - after,
            )

            def set_check_digit(digit: Column, index: Column) -> Column:
                check_digit = F.pmod(
                    _array_sum(
                        F.slice(luhn_deltas, index + 2 - group_size, group_size)
                    ),
                    10,
                )
                return F.when((index + 1) % group_size == 0, check_digit).otherwise(
                    digit
                )

            return F.transform(new_digits, set_check_digit)

        new_digits = F.transform(
            permuted,
            lambda digit, index: F.when(index < prefix_len, digits[index]).otherwise(
                digit
            ),
        )
        return F.when(
            _array_sum(_luhn_terms(digits)) % 10 == 0,
            _replace_numbers(value, r"\d", let(new_digits, with_check_digits)),
        )

    return let(_extract_numbers(value, r"\d"), replace_digits)


def _pseudonymise_ssn(value: Column, permute: Permutation) -> Column:
    """Permute an SSN within the valid range: areas 1 to 899 except 666, with a non-zero group and serial."""
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    ranks = permute(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(ranks, format_ssn),
    )


def _pseudonymise_us_phone(value: Column, permute: Permutation) -> Column:
    """Permute within ten-digit numbers whose exchange starts with 2 to 9, including unassigned area codes."""
    digits = _extract_numbers(value, r"\d")
    lower_bounds = F.lit([0, 0, 0, 2, 0, 0, 0, 0, 0, 0])
    ranks = F.zip_with(
        F.slice(digits, -10, 10), lower_bounds, lambda digit, low: digit - low
    )
    permuted = F.zip_with(
        permute(ranks, F.transform(lower_bounds, lambda low: 10 - low)),
        lower_bounds,
        lambda rank, low: rank + low,
    )
    new_digits = F.concat(F.slice(digits, 1, F.size(digits) - 10), permuted)
    return F.when(F.array_min(ranks) >= 0, _replace_numbers(value, r"\d", new_digits))


def _pseudonymise_international_phone(value: Column, permute: Permutation) -> Column:
    """Keep the country code, and permute the national number."""
    country_code = F.regexp_extract(value, COUNTRY_CODE_PATTERN, 0)
    national_number = F.substr(value, F.length(country_code) + 1)
    digits = _extract_numbers(national_number, r"\d")
    return F.concat(
        country_code,
        _replace_numbers(
            national_number,
            r"\d",
            permute(digits, F.array_repeat(F.lit(10), F.size(digits))),
        ),
    )


def _pseudonymise_ip_address(value: Column, permute: Permutation) -> Column:
    """Permute a valid IPv4 address (octets up to 255, no leading zeros), preserving each octet's digit count."""
    octets = _extract_numbers(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    ranks = permute(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    is_valid = (F.array_max(octets) <= 255) & (
        _replace_numbers(value, r"\d+", octets) == value
    )
    return F.when(
        is_valid,
        _replace_numbers(
            value, r"\d+", F.zip_with(ranks, lower_bounds, lambda rank, low: rank + low)
        ),
    )


def _permute_day(day: Column, years: range, permute: Permutation) -> Column:
    """Permute a date within ``years``, preserving the digit counts of its month and day and whether the day exceeds 12.

    The result therefore fits every format the original does and parses with the same field order. If it falls on
    29 February of a non-leap year, it is permuted again (cycle walking).
    """

    def get_format_signature(date: Column) -> Column:
        return F.array(F.month(date) > 9, F.day(date) > 9, F.day(date) > 12)

    def permute_within(candidates: Column) -> Column:
        def decode_date(digits: Column) -> Column:
            return F.format_string(
                "%d-%s", digits[0] + years.start, candidates[digits[1]]
            ).try_cast("date")

        def cycle_walk(digits: Column, step: Column) -> Column:
            permuted = permute(digits, F.array(F.lit(len(years)), F.size(candidates)))
            return F.when(
                (step > 1) & decode_date(digits).isNotNull(), digits
            ).otherwise(permuted)

        encoded_date = F.array(
            F.year(day) - years.start,
            F.array_position(candidates, format_month_day(day)).cast("int") - 1,
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(len(years))),
            encoded_date,
            cycle_walk,
            decode_date,
        )

    def format_month_day(date: Column) -> Column:
        return F.right(date.cast("string"), F.lit(5))

    leap_year_dates = F.expr("sequence(DATE '2000-01-01', DATE '2000-12-31')")
    return let(
        F.transform(
            F.filter(
                leap_year_dates,
                lambda other: get_format_signature(other) == get_format_signature(day),
            ),
            format_month_day,
        ),
        permute_within,
    )


def _pseudonymise_date(value: Column, permute: Permutation, years: range) -> Column:
    """Pseudonymise a date. A year-last date is parsed as day-first if it has dots or its first field exceeds 12."""
    fields = find_matches(value, r"\d+")
    is_day_first = value.contains(".") | (fields[0].cast("int") > 12)
    field_order = (
        F.when(F.length(fields[0]) == 4, "ymd")
        .when(is_day_first, "dmy")
        .otherwise("mdy")
    )

    def format_date(date: Column) -> Column:
        numbers = F.create_map(
            F.lit("y"), F.year(date), F.lit("m"), F.month(date), F.lit("d"), F.day(date)
        )
        parts = F.zip_with(
            fields,
            F.split(field_order, ""),
            lambda field, part: F.lpad(numbers[part], F.length(field), "0"),
        )
        return replace_matches(value, r"\d+", parts)

    def replace_date(day: Column) -> Column:
        return F.when(
            F.year(day).between(years[0], years[-1]),
            let(_permute_day(day, years, permute), format_date),
        )

    return let(
        F.concat_ws(
            "-", *(fields[F.instr(field_order, part) - 1] for part in "ymd")
        ).try_cast("date"),
        replace_date,
    )


def _code_point_to_char(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def _has_reversible_case(
    character: Column,
    convert: Callable[[Column], Column],
    revert: Callable[[Column], Column],
) -> Column:
    """Check that a case conversion changes the character and round-trips.

    Without ``let``, the optimizer would assume that the conversion is reversible.
    """
    return let(
        convert(character),
        lambda converted: (converted != character) & (revert(converted) == character),
    )


def _is_uppercase(character: Column) -> Column:
    return _has_reversible_case(character, F.lower, F.upper)


def _get_alphabet(code: Column) -> Column:
    """Return the substitution alphabet: the script's range, or else same-class code points in the same page of 128."""

    def classify_char(character: Column) -> Column:
        classes = (
            character.rlike(rf"\p{{{name}}}")
            for name in ("L", "Ll", "M", "Nd", "IsLatin", "IsGreek")
        )
        return F.array(
            *classes,
            _has_reversible_case(character, F.upper, F.lower),
            _is_uppercase(character),
        )

    def filter_page_by_class(char_class: Column) -> Column:
        page = F.sequence(code - code % 128, code - code % 128 + 127)
        return F.filter(
            page,
            lambda other: let(_code_point_to_char(other), classify_char) == char_class,
        )

    ranges = F.array(
        *(F.lit([ord(first), ord(last)]) for first, last in ALPHABET_RANGES)
    )
    matching_range = F.get(
        F.filter(ranges, lambda bounds: code.between(bounds[0], bounds[1])), 0
    )
    range_alphabet = let(
        matching_range, lambda bounds: F.sequence(bounds[0], bounds[1])
    )
    return F.coalesce(
        range_alphabet,
        let(let(_code_point_to_char(code), classify_char), filter_page_by_class),
    )


def _pseudonymise_email(value: Column, permute: Permutation) -> Column:
    """Permute the letters and digits before the top-level domain case-insensitively, preserving script and case."""
    replaceable_pattern = rf"[{ALPHANUMERIC_CHARS}](?![^.]*$)"
    characters = find_matches(value, replaceable_pattern)
    codes = F.transform(
        characters,
        lambda char: F.ascii(
            F.when(_is_uppercase(char), F.lower(char)).otherwise(char)
        ),
    )

    def permute_chars(alphabets: Column) -> Column:
        ranks = F.zip_with(
            alphabets,
            codes,
            lambda alphabet, code: F.array_position(alphabet, code) - 1,
        )
        digits = permute(
            ranks, F.transform(alphabets, lambda alphabet: F.size(alphabet))
        )
        return F.zip_with(
            alphabets,
            digits,
            lambda alphabet, digit: _code_point_to_char(alphabet[digit]),
        )

    permuted = let(F.transform(codes, _get_alphabet), permute_chars)
    case_restored = F.zip_with(
        characters,
        permuted,
        lambda old, new: F.when(_is_uppercase(old), F.upper(new)).otherwise(new),
    )
    return replace_matches(value, replaceable_pattern, case_restored)


class PiiFormat(NamedTuple):
    """A kind of PII, with its regex pattern and a replacement function that returns null for invalid values."""

    kind: str
    pattern: str
    replace: Callable[[Column, Permutation], Column]


def _international_phone_pattern() -> str:
    """Build a phone regex with per-country length limits, so that a match does not consume a following number."""
    digit = r"(?:[ -]?\d| ?\(\d(?=\d{1,3}\))|(?<=\(\d{2,4})\)[ -]?\d)"
    code_patterns = {
        max_digits: "|".join(map(str, codes))
        for max_digits, codes in COUNTRY_CODES_BY_MAX_DIGITS.items()
    }
    country_patterns = [
        rf"(?=\+(?:{codes})){COUNTRY_CODE_PATTERN}{digit}{{6,{max_digits}}}"
        for max_digits, codes in code_patterns.items()
    ]
    return "|".join([*country_patterns, f"{COUNTRY_CODE_PATTERN}{digit}{{6,13}}"])


def _build_pii_formats(years: range) -> list[PiiFormat]:
    """Return the supported PII formats, with e-mail first and the numeric formats after it."""
    us_phone_pattern = (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
    )
    return [
        PiiFormat(
            "email",
            rf"[{LOCAL_PART_CHARS}]++@[{ALPHANUMERIC_CHARS}][{ALPHANUMERIC_CHARS}.-]*\.\p{{L}}[\p{{L}}\p{{M}}]+",
            _pseudonymise_email,
        ),
        PiiFormat(
            "card",
            r"(?:2[2-7]|[3-9]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            _pseudonymise_card,
        ),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
        PiiFormat("phone", us_phone_pattern, _pseudonymise_us_phone),
        PiiFormat(
            "phone", _international_phone_pattern(), _pseudonymise_international_phone
        ),
        PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
        PiiFormat(
            "date",
            r"\d{4}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:\.\d\d?\.|/\d\d?/)\d{4}",
            partial(_pseudonymise_date, years=years),
        ),
    ]


def _replace_pii_in_span(
    span: Column, pii_pattern: str, get_replacement: Callable[[Column], Column]
) -> Column:
    """Replace the leftmost valid matches in a span that starts with a candidate, returning ``text`` and ``kinds``.

    Candidates may overlap, so an invalid one does not mask another that starts inside it. The span is split before
    each candidate, and any part of a replacement that extends past its segment is carried over in ``pending``.
    """

    def build_state(text: Column, pending: Column, kinds: Column) -> Column:
        return F.struct(
            text.alias("text"), pending.alias("pending"), kinds.alias("kinds")
        )

    def merge_segment(acc: Column, candidate: Column) -> Column:
        segment = candidate["piece"]
        pii_match = candidate["found"]
        should_replace = (acc["pending"] == "") & pii_match["new"].isNotNull()
        replacement = F.when(should_replace, pii_match["new"]).otherwise(acc["pending"])
        return build_state(
            F.concat(
                acc["text"],
                F.left(replacement, F.length(segment)),
                F.substr(segment, F.length(replacement) + 1),
            ),
            F.substr(replacement, F.length(segment) + 1),
            F.when(
                should_replace, F.array_append(acc["kinds"], pii_match["kind"])
            ).otherwise(acc["kinds"]),
        )

    candidates = F.zip_with(
        F.split(span, f"(?={pii_pattern})"),
        find_matches(span, f"(?=({pii_pattern}))", 1),
        lambda segment, value: F.struct(
            segment.alias("piece"), get_replacement(value).alias("found")
        ),
    )
    return F.aggregate(
        candidates,
        build_state(F.lit(""), F.lit(""), F.array().cast("array<string>")),
        merge_segment,
    )


def pseudonymise(
    docs: DataFrame, key: str, reverse: bool = False, years: range = range(1900, 2100)
) -> DataFrame:
    """Replace the PII in ``text``, and list the kind of each replaced value in ``pii_kinds``.

    Supports e-mail addresses in any script, payment cards, US social security numbers, phone numbers, IPv4
    addresses and dates within ``years``. A value is mapped consistently across formats. Values that fail validation
    are left unchanged, like all other text, and if two valid values overlap the first is replaced. A value may map
    to itself, with the same probability as to any other. A null text stays null and has no kinds. Each row is rewritten
    in full, without a shuffle. ``reverse`` restores the originals, unless a pseudonym happens to form another valid
    value with the numbers immediately before it.

    Keys derived from ``key`` appear in the query plan, so Spark's logs are as sensitive as the key itself.
    """
    if not key or not years or years.step != 1 or years[0] < 1000 or years[-1] > 9999:
        raise ValueError(
            "the key must not be empty, and the years must be consecutive and have four digits"
        )
    email_format, *numeric_formats = pii_formats = _build_pii_formats(years)
    numeric_pattern = "|".join(pii_format.pattern for pii_format in numeric_formats)
    pii_pattern = f"(?<![{LOCAL_PART_CHARS}]){email_format.pattern}|{NUMBER_START}(?:{numeric_pattern}){NUMBER_END}"
    # A space inside a value is always followed by a digit or a bracket, so no value crosses a span boundary.
    span_pattern = rf"(?:{pii_pattern})(?:\S++| (?=[\d(]))*+"

    def get_replacement(value: Column) -> Column:
        branches = []
        for kind, pattern, replace in pii_formats:
            subkey = hmac.digest(key.encode(), kind.encode(), "sha256").hex()
            pseudonym = replace(
                value, partial(feistel_permute, key=subkey, reverse=reverse)
            )
            fields = F.lit(kind).alias("kind"), pseudonym.alias("new")
            branches.append(F.when(value.rlike(f"^(?:{pattern})$"), F.struct(*fields)))
        return F.coalesce(*branches)

    text, spans = F.col("text"), F.col("pii_kinds")
    replaced_spans = F.transform(
        find_matches(text, span_pattern),
        lambda span: _replace_pii_in_span(span, pii_pattern, get_replacement),
    )
    return docs.withColumn(
        "pii_kinds", F.when(text.rlike("[0-9@]"), replaced_spans).otherwise(F.array())
    ).withColumns(
        {
            "text": F.when(
                F.size(spans) > 0, replace_matches(text, span_pattern, spans["text"])
            ).otherwise(text),
            "pii_kinds": F.flatten(spans["kinds"]),
        }
    )
