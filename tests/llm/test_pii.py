"""Tests PII detection against reference regexes, and quasi-identifier detection against co-occurrence counts.

All addresses, numbers and names are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm.pii import RedactionPolicy, redact_pii
from tidewatch.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_entities(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda x: x[1],
    )


def test_query_entities_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "😀",
        "é",
        "\n",
        "1.2.3.4",
        "256",
        "007",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "+378282246310005", "x", "٣"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "1." + "0" * 400 + "2.3.4",
        "9" * 400 + ".1.1.1",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += ["😀 10.0.0.1 ok\n" * 5000, "b" * 20_000 + " 1"]
    create_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_records(personal_data(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for row in rows:
        entities = find_reference_entities(texts[row["doc_id"]] or "")
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in entities]
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == expected_spans
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert +Counter({kind: row[f"n_{kind}"] for kind in PATTERNS}) == Counter(
            kind for kind, *_ in entities
        )


def test_redacted_terms_match_cooccurrence_reference(spark):
    rng = random.Random(1)
    addresses = ["", "", *(f"user{i}@example.org" for i in range(12))]
    texts = [
        f"{generate_text(rng, 5)} {rng.choice(addresses)} {generate_text(rng, 5)}"
        for _ in range(150)
    ]
    texts += texts[:10]
    word_sets = [set(text.split()) for text in texts]

    def probability(*terms: str) -> float:
        return sum(word_set.issuperset(terms) for word_set in word_sets) / (
            len(texts) + 1
        )

    def redact_text(text: str) -> str:
        address = next((word for word in text.split() if "@" in word), None)

        def redact_word(word: str) -> str:
            disclosure = math.log(
                probability(address, word) / probability(address) / probability(word)
            ) / -math.log(probability(address))
            return (
                "[REMOVED]"
                if disclosure > 1 - 1e-9
                else "[WORD]" if disclosure >= 0.7 else word
            )

        return (
            " ".join(
                "[EMAIL]" if word == address else redact_word(word)
                for word in text.split()
            )
            if address
            else text
        )

    expected = list(map(redact_text, texts))
    assert "[WORD]" in "".join(expected) and "[REMOVED]" in "".join(expected)
    redacted_df = redact_pii(
        create_texts_df(spark, texts), RedactionPolicy(generalise_at=0.7)
    )
    assert_rows_equal(redacted_df.select("doc_id", "sanitised"), enumerate(expected))


def test_generalises_or_removes_terms_by_disclosure_risk(spark):
    filler = "and so on " * 5
    texts = [
        f"Ask Quillon of Ulm, room 417: q@example.org {filler}quillon {i}x"
        for i in range(4)
    ]
    texts += [
        "Ulm has room 417.",
        "Ask once o@example.org",
        "Ask once o@example.org",
    ] + [f"Ask of room {filler}"] * 60
    policy = RedactionPolicy(min_texts=2, broader={"ulm": "a city"})
    redacted_texts = [
        f"Ask [REMOVED] of a city, room [NUMBER]: [EMAIL] {filler}[REMOVED] {i}x"
        for i in range(4)
    ]
    expected = [
        *redacted_texts,
        texts[4],
        "Ask once [EMAIL]",
        "Ask once [EMAIL]",
        *texts[7:],
    ]
    assert_rows_equal(
        redact_pii(create_texts_df(spark, texts), policy).select("doc_id", "sanitised"),
        enumerate(expected),
    )


def test_redacts_term_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 30
    templates = [
        "{0} " + filler + "{1}",
        "{2} {3}",
        "{2} " + filler + "{3}",
        "{3} " + filler * 2 + "{2}",
    ]
    texts = [
        template.format("Quillon", "q@example.org", "Varnek", "v@example.org")
        for template in templates
    ]
    expected = [
        template.format(*["[REMOVED]", "[EMAIL]"] * 2) for template in templates
    ]
    redacted_df = redact_pii(create_texts_df(spark, texts + [filler] * 40))
    assert_rows_equal(
        redacted_df.select("doc_id", "sanitised"), enumerate(expected + [filler] * 40)
    )


def test_terms_inside_or_adjacent_to_entity_count_as_cooccurring(spark):
    texts = [
        "Quillon: quillon@example.org",
        "ask quillon@example.org",
        "varnek10.0.0.1",
    ]
    expected = ["[REMOVED]: [EMAIL]", "ask [EMAIL]", "[REMOVED][IP]"]
    redacted_df = redact_pii(create_texts_df(spark, texts + ["ask"] * 20))
    assert_rows_equal(
        redacted_df.select("doc_id", "sanitised"), enumerate(expected + ["ask"] * 20)
    )


def test_redacts_long_text_with_many_entities_and_quasi_identifiers(spark):
    log = "".join(
        f"name{i} came from 10.0.{i // 250}.{i % 250}\n" for i in range(10_000)
    )
    redacted_df = redact_pii(create_texts_df(spark, [log] + ["came from"] * 9)).where(
        "doc_id = 0"
    )
    assert redacted_df.first().sanitised == "[REMOVED] came from [IP]\n" * 10_000


def test_handles_edge_case_rows_and_overlapping_entities(spark):
    rows = [
        (None, "😀 +378282246310005!"),
        (1, None),
        (1, ""),
        (2, "a@1.2.3.4 ."),
        (2, "a@1.2.3.4 ."),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = zip(rows, ["😀 [PHONE]!", None, "", "[EMAIL] .", "[EMAIL] ."])
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "sanitised", "doc"),
        [(*row, text, "extra") for row, text in expected],
    )
    assert_rows_equal(redact_pii(create_texts_df(spark, [])).select("doc_id"), [])
