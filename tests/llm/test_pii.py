import re

import pytest

from martlet.llm.jobs import pseudonymise_documents
from martlet.llm.pii import check_digit, permute, pseudonym, pseudonymise

KEY = b"a key for the tests"
#: Made-up personal data.
VALUES = {
    "card": "4550 9978 1072 0808",
    "ip": "137.187.58.226",
    "date": "2020-02-29",
    "phone": "+1 (672) 555-0196",
    "secret": "ab" * 20,
    "email": "an.49@mail7.example.com",
}


def test_permutation_is_one_to_one_at_any_size():
    for size in (1, 2, 7, 100, 1009):
        out = [permute(i, size, KEY, "t") for i in range(size)]
        assert sorted(out) == list(range(size))
        assert [permute(x, size, KEY, "t", back=True) for x in out] == list(range(size))


@pytest.mark.parametrize("kind", VALUES)
def test_pseudonyms_keep_the_format_and_can_be_reversed(kind):
    value = VALUES[kind]
    new = pseudonym(kind, value, KEY)
    assert new != value
    assert pseudonym(kind, new, KEY, back=True) == value
    assert pseudonym(kind, value, b"another key") != new
    if kind == "card":
        digits = new.replace(" ", "")
        assert check_digit(digits[:-1]) == digits[-1]


def test_equal_values_stay_linked_and_the_rest_stays(documents, odd_rows):
    text = "Write to {email} or {phone}, card {card}, from {ip} on {date}; token {secret}.".format(**VALUES)
    clean = "Order 4550997810720809, version 1.2.3, build 999.1.1.1, 2021-13-45 and 12 apples @ home."
    rows = [(20, text), (21, f"again {VALUES['email']}"), (22, clean)]
    found = {r.doc_id: r for r in pseudonymise(documents(rows + odd_rows), KEY).collect()}
    assert found[20].n_replaced == 6
    assert not any(x in found[20].text for x in VALUES.values())
    assert found[21].text.split()[1] in found[20].text
    assert (found[22].text, found[22].n_replaced) == (clean, 0)
    assert {i: found[i].text for i, _ in odd_rows} == dict(odd_rows)
    assert pseudonymise(documents([]), KEY).collect() == []


#: Made-up numbers and days; each line spells one of them in several ways.
SPELLINGS = {
    "phone": [
        ["+14155552671", "+1 (415) 555-2671", "(415) 555-2671", "415-555-2671", "1-415-555-2671", "001 415 555 2671"],
        ["+33 6 12 34 56 78", "+33612345678", "06 12 34 56 78", "0612345678", "+33 (0)6 12 34 56 78"],
        ["+49 30 12345678", "030 12345678", "(030) 12345678", "030/12345678", "0049 30 12345678"],
        ["030 1234567", "+49 30 1234567"],
        ["+34 612 345 678", "612 345 678", "612 34 56 78"],
    ],
    "date": [["31.12.1980", "12/31/1980", "31/12/1980", "1980-12-31", "31-12-1980"], ["3.4.2020", "03/04/2020", "2020-04-03"]],
}


@pytest.mark.parametrize("kind", SPELLINGS)
def test_all_spellings_are_found_and_stay_linked(documents, kind):
    rows = [x for of in SPELLINGS[kind] for x in of]
    texts = [(i, f"Noted {x}, then 12 more.") for i, x in enumerate(rows)]
    found = {r.doc_id: r for r in pseudonymise(documents(texts), KEY).collect()}
    new = {x: found[i].text[len("Noted ") : -len(", then 12 more.")] for i, x in enumerate(rows)}
    assert all(found[i].kinds == {kind: 1} for i in found)
    for same in SPELLINGS[kind]:
        if kind == "phone":
            # What follows country code and leading zero.
            size = min(len("".join(filter(str.isdigit, x)).lstrip("0")) for x in same)
            values = {"".join(filter(str.isdigit, new[x]))[-size:] for x in same}
        else:
            values = {tuple(sorted(int(p) for p in re.split("[./-]", new[x]))) for x in same}
        assert len(values) == 1, same
    for x in rows:
        assert new[x] != x
        back = pseudonym(kind, new[x], KEY, back=True)
        assert [int(p) for p in re.findall(r"\d+", back)] == [int(p) for p in re.findall(r"\d+", x)]


def test_amounts_are_no_phone_numbers(documents):
    """Made-up sentences: grouped thousands stay, the same format after a cue is a number to hide."""
    clean = ["Paid 650 000 000 euros.", "It cost 750 000 000 francs", "for 812 345 678 people", "649 120 300 €", "on 06/07 123456 units"]
    private = ["Call 612 345 678 now", "tel: 612 345 678 or mail"]
    found = {r.doc_id: r.text for r in pseudonymise(documents(list(enumerate(clean + private))), KEY).collect()}
    assert [found[i] for i in range(len(clean))] == clean
    assert not any("612 345 678" in x for x in found.values())


def test_each_call_without_a_key_draws_its_own(spark, documents, tmp_path):
    # Made-up address.
    text = "write to jo.doe@example.com"
    documents([(1, text), (2, text)]).write.parquet(str(tmp_path / "documents.parquet"))

    def texts(key=None):
        return {r.text for r in pseudonymise_documents(spark, str(tmp_path), key).collect()}

    first, second = texts(), texts()
    assert len(first) == len(second) == 1
    assert len({text} | first | second) == 3
    assert texts(KEY) == texts(KEY)
