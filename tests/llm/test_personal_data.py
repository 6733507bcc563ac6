"""All addresses, numbers and names in these texts are made up for the tests."""

from __future__ import annotations

import random
import re

from tests.llm.rows import documents, odd_texts, prose
from tidemark.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            sound = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if sound[kind]:
                found.append((kind, *match.span()))
    return found


def test_identifiers_are_those_of_the_plain_patterns():
    draw = random.Random(4)
    pieces = ["ab", "@", ".", "x-y", "_", "1", "255", "256", "4111 1111 1111 1111", "0", "+1", "(", ")", " ", "-", "é", "٣", "%", "5500-0000-0000-0004"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(20_000)]
    texts += ["a@b.cc_x@d.ee", "a@@b.c", "a@b", "1.2.3.4.5.6.7.8", "1.2.3.4.5.6.7", "000001.2.3.4", "+1 (555) 000-1234."]
    assert [personal_data.identifiers(text) for text in texts] == [plain_identifiers(text) for text in texts]


def test_very_long_runs_are_read_in_one_go():
    for run in ("a", "1", "999.", "@", "+1(", "a@", "1 "):
        assert personal_data.identifiers(run * 1_000_000) == []


def letters(seed: int, mail: str, name: str) -> str:
    return f"{prose(seed, 20)} {name} wrote from {mail} that {prose(seed + 100, 20)}"


def test_a_name_found_only_beside_an_address_reveals_it(spark):
    texts = [letters(k, "zo.q@mail.example", "Quillon") for k in range(5)]
    texts += [letters(k, f"other{k}@mail.example", "Anna") for k in range(10, 30)]
    texts += [letters(40, "copy@mail.example", "Copied")] * 9
    texts += [f"wrote from that anna {prose(k, 30)}" for k in range(50, 90)] + odd_texts()
    found = {row["id"]: row["spans"] for row in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    terms = {k: {texts[k][s["start"] : s["end"]] for s in spans if s["kind"] == "term"} for k, spans in found.items()}
    assert all(terms[k] == {"Quillon"} for k in range(5))
    assert not any(terms[k] for k in range(5, len(texts)))
    for k, text in enumerate(texts):
        assert [tuple(s) for s in found[k] if s["kind"] != "term"] == plain_identifiers(text or "")


def test_sanitised_documents_keep_all_but_personal_data(spark):
    texts = [letters(k, "zo.q@mail.example", "Quillon") for k in range(5)] + odd_texts()
    texts += [f"wrote from that {prose(k, 9)}" for k in range(60, 99)]
    docs = documents(spark, texts)
    clean = personal_data.sanitised(docs)
    assert clean.columns == docs.columns
    found = {row["doc_id"]: row for row in clean.collect()}
    for k, text in enumerate(texts):
        wanted = text.replace("Quillon", "<name>").replace("zo.q@mail.example", "<email>") if k < 5 else text
        assert tuple(found[k]) == (k, wanted, None, 7, "own")
    assert personal_data.sanitised(docs.limit(0)).collect() == []
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
