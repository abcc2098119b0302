"""Feistel pseudonyms. All addresses, card, phone and identity numbers here are made up for the tests."""

import hashlib
import random
import re
import unicodedata
from datetime import date, timedelta
from ipaddress import IPv4Address
from itertools import product

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clonetally.execution import materialize
from clonetally.llm.pseudonyms import feistel_permute, pseudonymise
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import documents, with_doc_ids, edge_case_rows, get_physical_plan

VALID_PII = {
    "email": ["Jo.Doe+7@mail3.example.com", "jo.doe+7@MAIL3.example.com"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "phone": ["+1 (212) 555-0142", "212-555-0142", "+12125550142", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "255.100.99.0"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
}
INVALID_PII = (
    "4111111111111112 x4111111111111111 0.4111111111111111 666-12-3456 123-00-4567 900-12-3456 256.1.1.1 01.2.3.4 "
    "1.2.3.4.5 1983-02-29 2100-01-01 0000-00-00 13/13/2000 version 2.0 12345 me@home @ 555-0142"
)


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def reference_feistel(state, radices, key):
    state = list(state)
    for round_no in range(10):
        digest = hashlib.sha256(
            f"{key}:{round_no}:{radices}:{state[1 - round_no % 2 :: 2]}".encode()
        ).hexdigest()
        for pos in range(round_no % 2, len(state), 2):
            shift = xxh64_intdigest(
                pos.to_bytes(4, "little"), xxh64_intdigest(digest.encode(), 42)
            )
            state[pos] = (state[pos] + shift - 2**64 * (shift >> 63)) % radices[pos]
    return state


def pseudonymize_and_check_round_trip(spark, texts, **options):
    """Return the pseudonymised texts after asserting that the same key restores the originals."""
    masked_df = materialize(
        pseudonymise(documents(spark, with_doc_ids(texts)), "key", **options)
    )
    assert_same_rows(
        pseudonymise(masked_df, "key", reverse=True, **options).select(
            "doc_id", "text"
        ),
        with_doc_ids(texts),
    )
    return [
        text for _, text in sorted(collect_rows(masked_df.select("doc_id", "text")))
    ]


def test_feistel_network_is_an_invertible_keyed_permutation(spark):
    domain = [list(value) for value in product(range(3), range(10), range(7))]
    df = spark.createDataFrame([(value,) for value in domain], "value array<int>")
    radices = F.lit([3, 10, 7])
    first_col, second_col = (
        feistel_permute(F.col("value"), radices, key) for key in ("one", "other")
    )
    original, first, second, restored = zip(
        *collect_rows(
            df.select(
                "value",
                first_col,
                second_col,
                feistel_permute(first_col, radices, "one", True),
            )
        )
    )
    assert sorted(first) == sorted(second) == domain and restored == original
    assert list(first) == [
        reference_feistel(value, [3, 10, 7], "one") for value in original
    ]
    assert sum(a == b or a == c for a, b, c in zip(first, second, original)) < 10


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    values = [
        (kind, value) for kind, examples in VALID_PII.items() for value in examples
    ]
    texts = [f"😀 {value}, and ({value})." for _, value in values]
    masked_df = pseudonymise(documents(spark, with_doc_ids(texts)), "key").select(
        "doc_id", "text", "pii_kinds"
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(masked_df))
    pseudonyms = {kind: [] for kind in VALID_PII}
    for (kind, value), before, (_, after, kinds) in zip(
        values, texts, sorted(collect_rows(masked_df))
    ):
        assert (
            kinds == [kind, kind]
            and value not in after
            and shape(after) == shape(before)
        )
        pseudonyms[kind].append(re.fullmatch(r"😀 (.*), and \(\1\)\.", after)[1])
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][
        1
    ].lower() and pseudonyms["email"][0].endswith(".com")
    assert digits(pseudonyms["card"][0]) == digits(pseudonyms["card"][1])
    for card in pseudonyms["card"]:
        assert (
            sum(
                sum(divmod(digit << pos % 2, 10))
                for pos, digit in enumerate(digits(card)[::-1])
            )
            % 10
            == 0
        )
    assert (
        digits(pseudonyms["phone"][0])
        == [1, *digits(pseudonyms["phone"][1])]
        == digits(pseudonyms["phone"][2])
    )
    assert all(map(IPv4Address, pseudonyms["ip"]))
    day = date.fromisoformat(pseudonyms["date"][0])
    assert pseudonyms["date"][1:3] == [f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}"]


def test_non_pii_is_unchanged_and_round_trip_restores_all_text(spark):
    all_examples = " ".join(
        [
            *(value for examples in VALID_PII.values() for value in examples),
            "2020-05-06T07:08",
            INVALID_PII,
        ]
    )
    clean_rows = [*edge_case_rows(), (1, INVALID_PII)]
    pii_rows = [(2, all_examples), (3, "at 192.0.2.1\n" * 3000)]
    masked_df = materialize(
        pseudonymise(documents(spark, clean_rows + pii_rows), "key")
    )
    assert_same_rows(
        masked_df.filter("size(pii_kinds) = 0").select("doc_id", "text"), clean_rows
    )
    assert_same_rows(
        masked_df.filter("doc_id > 1").selectExpr("doc_id", "size(pii_kinds)"),
        [(2, 21), (3, 3000)],
    )
    assert_same_rows(
        pseudonymise(masked_df, "key", reverse=True).select("doc_id", "text"),
        clean_rows + pii_rows,
    )


def test_pseudonyms_are_independent_of_adjacent_numbers(spark):
    values = [
        "4111 1111 1111 1111",
        "2221 0000 0000 0009",
        "+44 20 7946 0958",
        "+44 (0)20 7946 0958",
    ]
    values += [
        "+55 (11) 91234-5678",
        "+33 1 99 00 12 34",
        "212 555 0142",
        "25/12/1984",
        "1.2.1984",
        "1984/02/01",
    ]
    templates = [
        "{}",
        "paid in 2024 {}",
        "order 4321 8765 {} 12 times",
        "{} 2031 123",
        "{0} {0}",
    ]
    masked_texts = pseudonymize_and_check_round_trip(
        spark,
        [template.format(value) for template in templates for value in values]
        + ["000-000-0000"],
    )
    assert all(
        masked != value and shape(masked) == shape(value)
        for value, masked in zip(values, masked_texts)
    )
    assert masked_texts == [
        template.format(masked)
        for template in templates
        for masked in masked_texts[: len(values)]
    ] + ["000-000-0000"]


def test_round_trip_handles_overlapping_card_numbers(spark):
    rng = random.Random(1)
    texts = [
        " ".join(str(rng.randint(1000, 9999)) for _ in range(12)) for _ in range(300)
    ]
    assert (
        sum(
            text != masked
            for text, masked in zip(
                texts, pseudonymize_and_check_round_trip(spark, texts)
            )
        )
        > 100
    )


def test_email_pseudonyms_preserve_unicode_scripts(spark):
    def get_scripts(text):
        return [
            (unicodedata.name(character).split()[0], unicodedata.category(character))
            for character in text
        ]

    names = [
        "иван.петров",
        "ИВАН.Петров",
        "josé",
        "Οδυσσέας",
        "张伟",
        "राहुल",
        "x" * 80,
    ]
    emails = [f"{name}@münchen.{'a.' * 12}de" for name in names]
    masked_emails = pseudonymize_and_check_round_trip(spark, emails)
    assert (
        list(map(get_scripts, masked_emails)) == list(map(get_scripts, emails))
        and masked_emails[0] == masked_emails[1].lower()
    )
    assert not any(
        part in masked
        for name, masked in zip(names, masked_emails)
        for part in ["münchen", "a.a.a.a", *name.split(".")]
    )


def test_dates_in_year_range_are_permuted_consistently_across_formats(spark):
    def render_formats(day):
        slash_prefix = (
            f"{day.day}/{day.month}" if day.day > 12 else f"{day.month}/{day.day}"
        )
        return f"{day} {day.day}.{day.month}.{day.year} {slash_prefix}/{day.year} {day:%m/%d/%Y}"

    days = [date(1799, 1, 1) + timedelta(offset) for offset in range(6 * 365 + 1)]
    *masked_texts, out_of_range = pseudonymize_and_check_round_trip(
        spark, [*map(render_formats, days), "1984-02-29"], years=range(1799, 1805)
    )
    assert (
        sorted(masked_texts) == list(map(render_formats, days))
        and out_of_range == "1984-02-29"
    )
    assert (
        sum(masked == render_formats(day) for day, masked in zip(days, masked_texts))
        < 20
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pseudonymise(documents(spark, []), "key")) == []
