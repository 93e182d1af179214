"""Personal data beyond fixed patterns: what the labelers and the classifier find in texts made up for the test."""

import random

from promptmeter.llm import pii

GIVEN = ["Alice", "Robert", "Maria", "Thomas", "Susan", "Peter", "Elena", "Kevin"]
FAMILY = ["Quimby", "Harlowe", "Vandermeer", "O'Dowd", "Okonkwo", "Lindqvist", "Ferrante", "Achterberg"]
STREETS = ["Juniper Street", "Old Mill Road", "Harbour Avenue", "Kestrel Lane"]


def _secret(rng, size=32):
    return "".join(rng.choice("abcdef0123456789") for _ in range(size - 8)) + "a1b2c3d4"


def _documents():
    """Invented sentences with the personal span that each holds, or none. All data in them is made up."""
    rng, rows = random.Random(5), []
    for _ in range(60):
        person = f"{rng.choice(GIVEN)} {rng.choice(FAMILY)}"
        rows += [("name", f"the report was written by {person} in spring", person),
                 ("name", f"please ask Mr. {person} about it", person)]
        place = f"{rng.randint(1, 999)} {rng.choice(STREETS)}"
        rows.append(("address", f"she lives at {place}, near the old mill", place))
        secret = _secret(rng)
        rows += [("secret", f'set api_key = "{secret}" before the call', secret), ("secret", f"the token {secret} still works", secret)]
        phone = f"{rng.randint(200, 999)}-555-{rng.randint(1000, 9999)}"
        rows.append(("number", f"my phone is {phone} after six", phone))
        rows += [(None, f"The New Harbour Museum opened on {rng.randint(1, 28)} March and closed", None),
                 (None, f"see top-{rng.randint(2, 99)}-reasons-to-visit-the-coast for more", None),
                 (None, f"order {rng.randint(10 ** 7, 10 ** 8)} was sent, with {rng.randint(2, 99)} Boxes in it", None),
                 (None, f"version 2024-01-{rng.randint(10, 28)} fixes the scan of commit {_secret(rng, 40)}", None)]
    return [(n, kind, text, value) for n, (kind, text, value) in enumerate(rows)]


def test_recall_by_kind_and_clean_texts(spark):
    docs = spark.createDataFrame(_documents(), "id int, kind string, text string, value string")
    found = pii.find_personal_data(docs, pii.fit_labelers(pii.personal_candidates(docs))).collect()
    for kind in pii.KINDS:
        own = [row for row in found if row["kind"] == kind]
        hits = [row for row in own if (kind, row["value"]) in {(s["kind"], row["text"][s["start"]:s["end"]]) for s in row["spans"]}]
        assert len(hits) >= 0.9 * len(own), (kind, len(hits), len(own))
    clean = [row for row in found if row["kind"] is None]
    assert sum(bool(row["spans"]) for row in clean) <= 0.05 * len(clean), [row["text"] for row in clean if row["spans"]][:5]


def test_many_matches_in_one_text(spark):
    text = " ".join(f"u{n}@mail.example" for n in range(40_000))
    docs = spark.createDataFrame([(text,)], "text string")
    spans = pii.find_personal_data(docs, {kind: [0.0] * (len(asked.facts) + 1) for kind, asked in pii.KINDS.items()}).first()["spans"]
    assert len(spans) == 40_000
    assert all(text[s["start"]:s["end"]] == f"u{n}@mail.example" for n, s in enumerate(spans))
