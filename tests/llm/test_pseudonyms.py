"""Pseudonyms keep formats and checks.  All personal data here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tessera.llm import pseudonyms as P

KEY = b"a key made up for tests"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(P.permute(x, size, KEY, "kind") for x in range(size)) == list(range(size))


CARDS = ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "378282246310005"]


def test_cards():
    changed = [P.pseudonymize(f"paid by {c}.", KEY)[0][8:-1] for c in CARDS]
    for old, new in zip(CARDS, changed):
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
        assert P._luhn("".join(filter(str.isdigit, new))) % 10 == 0
    assert changed[1].replace(" ", "") == changed[0]  # equal numbers stay equal


@pytest.mark.parametrize(
    "text",
    ["2021-02-28", "31.12.1999", "1.2.2003", "12/31/1999", "31/12/1999", "10.20.30.40", "+1 (988) 555-2485", "(212) 555-0100",
     "+49 30 1234567", "+33 6 12 34 56 78", "+33 1 23 45 67 89", "+33 (0)6 12 34 56 78", "+4930 1234567", "+33612345678",
     "123-45-6789", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "jo.doe-7@mail.example.org"],
)
def test_formats_stay(text):
    new, count = P.pseudonymize(f"At {text}, they said.", KEY)
    new = new[3 : -len(", they said.")]
    form = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", t)))
    assert count == 1 and new != text and len(new) == len(text)
    assert form(new) == form(text) or "example.org" in text
    again, count = P.pseudonymize(f"{new} again", KEY)
    assert count == 1 and again != f"{new} again"  # the new value is valid, too


ADDRESSES = ["190.137.223.204", "97.51.17.173"]


@pytest.mark.parametrize("after", ["123", "1234", "12/27", "12/2027", "2021-02-28", "31.12.1999", "4111111111111111", *ADDRESSES])
@pytest.mark.parametrize(
    "number",
    [*CARDS, "+1 (017) 555-7713", "+1 (988) 555-2485", "+33 6 12 34 56 78", "BE68 5390 0754 7034", "BE68539007547034",
     "GB82 WEST 1234 5698 7654 32"],
)
def test_a_number_behind_changes_nothing(number, after):
    apart = [P.pseudonymize(t, KEY) for t in (number, after)]
    assert apart[0][1] == 1
    assert P.pseudonymize(f"{number} {after}", KEY) == (f"{apart[0][0]} {apart[1][0]}", 1 + apart[1][1])


def test_cards_before_other_numbers_stay_linked():
    for k in range(300):
        body = f"4{k:014d}"
        number = body + str(-P._luhn(body + "0") % 10)
        new = P.card(number, KEY)
        assert all(P.pseudonymize(f"{number} {after}", KEY)[0].startswith(new + " ") for after in ("123", "12/27", ADDRESSES[0]))


def test_accounts_in_a_row():
    number = "BE68 5390 0754 7034"
    new = P.pseudonymize(number, KEY)[0]
    assert P.pseudonymize(f"{number} {number} PAID", KEY) == (f"{new} {new} PAID", 2)


@pytest.mark.parametrize(
    "text",
    ["4111111111111112", "2021-02-30", "99.99.9999", "300.1.2.3", "version 1.2.3", "000-12-3456", "GB00 WEST 1234 5698 7654 32",
     "a@b", "@", "id4111111111111111", "12", "", "0000000000000000"],
)
def test_invalid_values_stay(text):
    assert P.pseudonymize(text, KEY) == (text, 0)


def test_dates_are_permuted_one_to_one():
    days = [dt.date(2000, 1, 1) + dt.timedelta(k) for k in range(3000)]
    for notation in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y"):
        texts = {d.strftime(notation) for d in days}
        new = {t: P.date(t, KEY) for t in texts}
        assert len(set(new.values())) == len(texts)


def test_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumnRenamed("source", "done")
    before = docs.collect()
    after = P.replace_personal_data(docs, key="made up").collect()
    assert [r.doc_id for r in after] == [r.doc_id for r in before]
    assert all((a.text is None) == (b.text is None) and len(a.text or "") == len(b.text or "") for a, b in zip(after, before))
    private = re.compile(r"[\w.]+@[\w.]+\w|(?<!\w)\d{16}(?!\w)|\+1 \(\d{3}\) \d{3}-\d{4}|(?<![\w.])\d+\.\d+\.\d+\.\d+(?!\w)")
    # Numbers with a wrong check digit are no card numbers and stay.
    wrong = lambda m: len(m) == 16 and m.isdigit() and P._luhn(m) % 10 > 0
    pairs = [(m, m in a.text) for a, b in zip(after, before) for m in private.findall(b.text or "")]
    assert all(stays == wrong(m) for m, stays in pairs) and sum(r.n_replaced for r in after) > 20


def test_odd_texts(spark):
    rows = [(None, "a"), ("", "b"), ("9" * 300_000, "c"), ("@" * 100_000, "d"), ("1." * 100_000, "e"), ("AB12 " * 50_000, "f")]
    rows.append(("+" + "1" * 30 + " +1 2 3 4" * 30_000, "g"))
    docs = spark.createDataFrame(rows, "text string, n_replaced string")
    out = P.replace_personal_data(docs)
    assert [(r.text, r.n_replaced) for r in out.collect()] == [(t, 0) for t, _ in rows]
    assert P.replace_personal_data(docs.limit(0)).count() == 0
