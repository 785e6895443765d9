import random
import re

from riskframe.llm.personal_data import (
    find_spans, labelled_table, mask_personal_data, pattern_spans, personal_data_report, trained_field,
)


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    digits = lambda m: len(re.sub("[^0-9]", "", m[0]))
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= digits(m) <= 19 and luhn(m[0])]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= digits(m) <= 15]
    return sorted((k, m.start(), m.end()) for k, m in found)


def test_patterns_equal_plain_regular_expressions_on_random_text():
    rng = random.Random(1)
    parts = ["1", "25", ".", ".", "@", "a", "b-", "+", "+1 ", " ", "(", "-", "256", "0", "4111111111111111", "_", "é"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert sorted(pattern_spans(text)) == plain_spans(text), text


def test_field_reaches_held_out_accuracy():
    """Invented sentences with other random values than in training."""
    rows = labelled_table(copies=6, seed=99)
    found = find_spans([t for t, _ in rows], trained_field())
    right = sum(len(set(want) & set(got)) for (_, want), (_, got) in zip(rows, found))
    assert right >= 0.9 * sum(len(want) for _, want in rows)
    assert right >= 0.9 * sum(len(got) for _, got in found)


def test_neighbouring_items_stay_apart():
    """All numbers and addresses are made up."""
    lists = [["212-555-0143", "415-555-0188"], ["(212) 555-0143", "(415) 555-0188", "(646) 555-0121"],
             ["212 555 0143", "415 555 0188"], ["4111 1111 1111 1111", "5500 0000 0000 0004"], ["01 42 68 53 00", "01 42 68 53 11"],
             ["10.20.30.40", "192.168.100.7"], ["ann@example.org", "bob@example.com"]]
    for items in lists:
        for mark in (", ", " ", "; "):
            text = f"reach us on {mark.join(items)} today"
            (_, found), = find_spans([text], trained_field())
            assert [text[s:e] for _, s, e in found] == items, text


def test_masking_and_reports(spark, odd_docs, no_docs):
    """The number and the address are made up."""
    docs = spark.createDataFrame([(1, "é call (212) 555-0187 or a.b@example.org now", 5)], "doc_id long, text string, n long")
    row = personal_data_report(docs).first()
    assert row["spans"] == "email:25:40,phone:7:21" and row["n_email"] == 1 and row["n_phone"] == 0
    assert mask_personal_data(docs).first().asDict() == {"doc_id": 1, "text": "é call [PHONE] or [EMAIL] now", "n": 5}
    out = personal_data_report(odd_docs).toPandas()
    assert len(out) == 8 and (out["spans"] == "").all()
    assert mask_personal_data(odd_docs).where("text is null").count() == 1
    assert personal_data_report(no_docs).count() == mask_personal_data(no_docs).count() == 0
