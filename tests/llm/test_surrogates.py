import re

import pytest

from cardlens.llm import surrogates
from cardlens.llm.surrogates import distinct_surrogates, replace_personal_data

# All people, numbers and addresses here are made up for the test.
TEXTS = [
    None, "", "no data, version 1.2.3 of 2024-01-02",
    "Mail Jo.Doe9@mail.example.com or jo.doe9@mail.example.com, +1 (988) 555-2485.",
    "Card 4111 1111 1111 1111 or 4111111111111111; host 10.20.30.40, call 988-555-2485",
    "Mrs Anna Smith met Mr. Smith. Mr Paul Jones and MRS ok. г-жа Анна Петрова",
    "Ask Mrs Anna Jones. JO.DOE9@MAIL.EXAMPLE.COM",
]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def replaced(spark, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, gaps string")
    return {r.doc_id: r for r in replace_personal_data(docs, key).collect()}


def test_surrogates_keep_kind_form_and_identity(spark):
    got = replaced(spark)
    assert [got[i].text for i in range(3)] == TEXTS[:3] and got[2].n_replaced == 0
    first, second, phone = re.fullmatch(r"Mail (\S+) or (\S+), (\+\d \(\d{3}\) \d{3}-\d{4})\.", got[3].text).groups()
    assert first.lower() == second and second.endswith(".com") and second != "jo.doe9@mail.example.com"
    assert got[6].text.split()[-1] == second.upper()
    assert phone != "+1 (988) 555-2485"
    spaced, plain, host, call = re.fullmatch(
        r"Card (\d{4} \d{4} \d{4} \d{4}) or (\d{16}); host ([\d.]+), call (\d{3}-\d{3}-\d{4})", got[4].text).groups()
    assert spaced.replace(" ", "") == plain and plain[0] == "4" and luhn(plain) % 10 == 0
    assert host != "10.20.30.40" and all(1 <= int(x) <= 254 for x in host.split("."))
    anna, smith, smith2, paul, jones, cyrillic, _ = re.fullmatch(
        r"Mrs (\w+) (\w+) met Mr\. (\w+)\. Mr (\w+) (\w+) and MRS ok\. г-жа ([А-я]+) ([А-я]+)", got[5].text).groups()
    assert smith == smith2 != "Smith" and anna.endswith("na") and paul.endswith("n") and cyrillic.endswith("на")
    assert f"Mrs {anna} {jones}." in got[6].text


def test_other_key_gives_other_surrogates_and_reruns_agree(spark):
    assert replaced(spark) == replaced(spark)
    assert replaced(spark, "other")[4].text != replaced(spark)[4].text


def test_clashes_are_drawn_again(spark):
    # Two-digit numbers leave few surrogates, so the first draws clash often.
    values = spark.createDataFrame([("phone", f"{i:02}") for i in range(45)] * 2, "kind string, value string")
    got = {r.value: r.surrogate for r in distinct_surrogates(values, "k").collect()}
    assert len(got) == len(set(got.values())) == 45 and not set(got) & set(got.values())


def test_initials_longer_names_bare_mentions_and_national_phones(spark):
    # All people and numbers are made up for the test.
    texts = ["Mrs Anna Smith called. Smith paid, Anna's too. Paris stays.", "Mr J. Smith and Mrs Anna Maria Smith",
             "555.123.4567, 1-800-555-1234 or 06 12 34 56 78."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    anna, smith = re.fullmatch(r"Mrs (\w+) (\w+) called\. \2 paid, \1's too\. Paris stays\.", got[0].text).groups()
    assert not {anna, smith} & {"Anna", "Smith"} and got[0].n_replaced == 4
    assert re.fullmatch(rf"Mr J\. {smith} and Mrs {anna} (?!Maria)\w+ {smith}", got[1].text)
    assert got[2].n_replaced == 3 and not re.search("4567|1234|56 78", got[2].text)


def test_more_names_than_short_surrogates(spark, monkeypatch):
    # Two consonants and one vowel give eight names of three syllables.
    monkeypatch.setitem(surrogates.LETTERS, "latin", ("bd", "a"))
    values = spark.createDataFrame([("surname", f"name{i}") for i in range(12)], "kind string, value string")
    assert len({r.surrogate for r in distinct_surrogates(values, "k").collect()}) == 12


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "10.20.30.40"), (1, "10.20.30.40"), (None, "10.20.30.40")], "doc_id long, text string")
    texts = [r.text for r in replace_personal_data(docs, "k").collect()]
    assert len(texts) == 3 and len(set(texts)) == 1
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_a_name_has_one_surrogate_whatever_stands_beside_it(spark):
    # All people and numbers are made up for the test.
    texts = ["Mrs Anna Smith came. Mrs Anna left.", "Mrs Anna Smith and Dr Anna Smith", "Call +33 6 12 34 56 78, or +49 30 1234567 now", "Version +12 345"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    anna, smith = re.fullmatch(r"Mrs (\w+) (\w+) came\. Mrs \1 left\.", got[0]).groups()
    assert got[1] == f"Mrs {anna} {smith} and Dr {anna} {smith}" and "Anna" != anna
    assert re.fullmatch(r"Call \+\d\d \d( \d\d){4}, or \+\d\d \d\d \d{7} now", got[2]) and "12 34 56" not in got[2] and got[3] == texts[3]


def test_a_key_is_demanded(spark):
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "")


def test_bank_accounts_keep_country_form_and_check_digits(spark):
    # The account numbers are made up for the test.
    texts = ["Pay DE89 3704 0044 0532 0130 00 or DE89370400440532013000.", "GB29NWBK60161331926819, not AB12 or TYPE AB12 CDEF"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    spaced, plain = re.fullmatch(r"Pay (DE\d\d(?: \d{4}){4} \d\d) or (DE\d{20})\.", got[0]).groups()
    british, = re.fullmatch(r"(GB\d\d[A-Z]{4}\d{14}), not AB12 or TYPE AB12 CDEF", got[1]).groups()
    assert spaced.replace(" ", "") == plain != "DE89370400440532013000" and british != "GB29NWBK60161331926819"
    for number in (plain, british):
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
