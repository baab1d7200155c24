"""All numbers, dates, addresses and secrets in this module are synthetic test data."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tabstack.llm import queries
from tabstack.llm.feistel import FeistelCipher
from tabstack.llm.pseudonyms import pseudonymise
from tests.llm import corpus
from tests.support import column, get_physical_plan

SECRET = "test secret"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def make_pii_examples(seed):
    """Yield a ``(kind, valid value, validator)`` tuple for each PII format."""
    rng = random.Random(seed)

    def random_digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def fill_check_digits(template, width, is_valid):
        return next(
            filter(is_valid, (template.format(f"{n:0{width}}") for n in range(2, 99)))
        )

    card = f"4{random_digits(14)}"
    card = next(
        filter(passes_luhn, (f"{card}{check_digit}" for check_digit in range(10)))
    )
    day = date(1900, 1, 1) + timedelta(rng.randrange(73_000))
    yield "card", card, passes_luhn
    yield "card", "-".join(re.findall("....", card)), passes_luhn
    yield "iban", fill_check_digits(
        f"DE{{}}{random_digits(18)}", 2, passes_mod_97
    ), passes_mod_97
    spaced_template = f"GB{{}} ABCD {random_digits(4)} {random_digits(4)} {random_digits(4)} {random_digits(2)}"
    yield "iban", fill_check_digits(spaced_template, 2, passes_mod_97), passes_mod_97
    ssn = f"{rng.choice([1, 665, 667, 899]):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
    yield "ssn", ssn, re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....").fullmatch
    yield "ipv4", ".".join(
        str(rng.randrange(256)) for _ in range(4)
    ), ipaddress.IPv4Address
    for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"):
        yield "date", day.strftime(fmt), lambda value, fmt=fmt: datetime.strptime(
            value, fmt
        )
    yield "phone", f"+1 ({random_digits(3)}) 555-{random_digits(4)}", lambda value: value.startswith(
        "+1 "
    )
    yield "phone", f"+44 20 {random_digits(4)} {random_digits(4)}", lambda value: value.startswith(
        "+44 "
    )
    local_part = f"a.b{random_digits(rng.randint(5, 45))}"
    yield "email", f"{local_part}@mail.example.org", lambda value: value.endswith(
        "@mail.example.org"
    )


def pseudonymise_texts(spark, texts, secret=SECRET):
    return pseudonymise(
        corpus.make_dataframe(spark, enumerate(texts)), secret
    ).collect()


def test_feistel_cipher_permutes_ranges_and_digit_strings(spark):
    cipher = FeistelCipher(SECRET)
    tweak = F.lit("test")
    id_col = F.col("id")
    encrypted_df = spark.range(1000).select(
        cipher.number(tweak, id_col, F.lit(25), F.lit(40)).alias("number"),
        cipher.digits(tweak, F.lpad(id_col, 3, "0")).alias("digits"),
    )
    numbers = column(encrypted_df, "number")
    assert sorted(numbers) == list(range(1000))
    assert sum(index == value for index, value in enumerate(numbers)) < 10
    assert sorted(column(encrypted_df, "digits")) == [f"{n:03}" for n in range(1000)]


def test_pseudonyms_are_valid_format_preserving_and_one_to_one(spark):
    cases = [case for seed in range(40) for case in make_pii_examples(seed)] * 2
    rows = pseudonymise_texts(spark, [f"é {value}, b" for _, value, _ in cases])
    pairs = set()
    for (kind, value, is_valid), row in zip(cases, rows, strict=True):
        (pseudonym,) = row.pseudonyms
        assert (pseudonym.kind, row.text) == (kind, f"é {pseudonym.value}, b")
        assert pseudonym.value != value and is_valid(pseudonym.value)
        assert re.sub(r"\w", "x", pseudonym.value) == re.sub(r"\w", "x", value)
        pairs.add((value, pseudonym.value))
    assert (
        len(pairs) == len(dict(pairs)) == len({replacement for _, replacement in pairs})
    )


def test_pseudonyms_match_across_formats_and_differ_across_secrets(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (212) 555-0100",
        "212.555.0100",
    ]
    texts += ["Ann@Example.org", "ann@example.org", "1999-12-31T10:00", "31/12/1999"]
    outputs = [row.text for row in pseudonymise_texts(spark, texts)]
    digits = [re.sub(r"\D", "", text) for text in outputs]
    assert (
        digits[0] == digits[1]
        and digits[2] == f"1{digits[3]}"
        and outputs[4].lower() == outputs[5]
    )
    assert (
        datetime.fromisoformat(outputs[6]).date()
        == datetime.strptime(outputs[7], "%d/%m/%Y").date()
    )
    assert not {
        row.text for row in pseudonymise_texts(spark, texts, "another secret")
    } & {*outputs, *texts}


def test_invalid_values_are_not_replaced(spark):
    invalid = """4111111111111112; 2023-02-30; 13/13/2020; 1850-01-01; 256.1.1.1; 1.02.3.4;
        1.2.3.4.5; 000-12-3456; 666-12-3456; DE00123456789012345678; version 4.0;
        x4111111111111111; a@b"""
    invalid_row, mixed_row = pseudonymise_texts(
        spark, [invalid, f"{invalid} 10.0.0.1 {invalid}"]
    )
    assert (invalid_row.text, invalid_row.pseudonyms) == (invalid, [])
    assert mixed_row.text == f"{invalid} {mixed_row.pseudonyms[0].value} {invalid}"


def test_replaces_all_matches_in_long_text(spark):
    (row,) = pseudonymise_texts(spark, ["9" * 50_000 + " from 192.168.10.20" * 5000])
    assert len(row.pseudonyms) == 5000 and "192.168.10.20" not in row.text


def test_preserves_edge_case_rows_without_udfs_or_shuffles(awkward_docs):
    result_df = pseudonymise(awkward_docs, SECRET)
    assert corpus.row_multiset(result_df.drop("pseudonyms")) == corpus.row_multiset(
        awkward_docs
    )
    assert not any(column(result_df, "pseudonyms"))
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(result_df).rpartition("+- ")[0]
    )
    with pytest.raises(ValueError):
        pseudonymise(awkward_docs, "")


def test_query_keeps_all_documents_and_changes_only_those_with_pii(spark, any_dir):
    originals = corpus.read_rows(any_dir, "documents", "doc_id", "text")
    rows = queries.pseudonymised_texts(spark, any_dir, SECRET).collect()
    assert len(rows) == len(originals)
    assert all(
        ((row.doc_id, row.text) in originals) == (row.n_replaced == 0) for row in rows
    )
