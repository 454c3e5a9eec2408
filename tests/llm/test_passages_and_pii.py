"""Repeated passages and personal data, compared with brute force over made-up texts."""

import hashlib
import random
import re

from orderlake.llm.personal_data import find_personal_data, mask_personal_data
from orderlake.llm.repeated_passages import repeated_passages

WORD = r"[^\x20\x09-\x0D]+"


def brute_passages(rows, size):
    starts = {}
    split = [(i, re.findall(WORD, t or "")) for i, t in rows]
    for i, words in split:
        for at in range(len(words) - size + 1):
            run = tuple(words[at : at + size])
            if i is not None:
                starts[run] = min(i, starts.get(run, i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - size + 1):
            if i is not None and starts[tuple(words[at : at + size])] < i:
                gone.update(range(at, at + size))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    shared = [[f"p{rng.randrange(40)}" for _ in range(n)] for n in (9, 10, 11, 25)]
    rows = [(1, None), (2, ""), (None, " ".join(shared[3])), (3, "a b c")]
    for i in range(4, 120):
        words = [f"w{rng.randrange(30)}é" for _ in range(rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(200 + k, rows[50][1]) for k in range(5)] + [(50, "x " * 12), (50, "x " * 12), (7, rows[60][1])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, anchors string")
    got = [
        (r.doc_id, r.n_words, sum(x.end - x.start for x in r.removed), r.kept_sha256)
        for r in repeated_passages(docs, window=10).collect()
    ]
    assert sorted(got, key=str) == sorted(brute_passages(rows, 10), key=str)
    assert repeated_passages(docs.limit(0), window=10).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def brute_spans(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in BASE.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_personal_data_matches_brute_force(spark):
    # Invented addresses and numbers; the card numbers are the usual test values.
    parts = ["a.b@c.example", "x@y", "_q@z.org", "@", "1.2.3.4", "256.1.1.1", "001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (988) 555-2485", "+49 30 1234", "+", "é𝄞", " ", " ", "\n", "word", "5500005555555559", "12", ".", "-", "0" * 30]
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(25)))) for i in range(600)]
    # A long table of numbers with a few addresses among them.
    numbers = " | ".join("a.b@c.example" if i % 4000 == 7 else str(i * 7919 % 10**6) for i in range(200_000))
    rows += [(1004, numbers), (1000, None), (1001, "9 " * 60_000), (1002, "a." * 4000 + "@b" + ".c" * 50_000), (1003, "a" * 8000)]
    docs = spark.createDataFrame([(i, t, "clash", len(t or "")) for i, t in rows], "doc_id long, text string, spans string, n_chars long")
    for row in find_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE]
        assert found == brute_spans(row.document.text), row.document.text[:200]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    for row in masked.where("doc_id < 1000").collect():
        assert row.n_chars == len(row.text)
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_added_kinds_and_masking(spark):
    # Invented contact lines; the account number is the published example of its format.
    rows = [
        (1, "My IBAN is GB82 WEST 1234 5698 7654 32, thanks", "My IBAN is [ACCOUNT], thanks"),
        (2, "GB83 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        (3, "call me: 988-555-2485 or +1 988-555-2485", "call me: [LOCAL_PHONE] or [PHONE]"),
        (4, "part 988-555-2485", "part 988-555-2485"),
        (5, "é a@b.example, 1.2.3.4", "é [EMAIL], [IP]"),
        (6, None, None),
    ]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    assert {r.doc_id: r.text for r in mask_personal_data(docs).collect()} == {i: w for i, _, w in rows}


def test_accounts_end_before_the_next_word(spark):
    # Invented payment lines around published examples of account numbers.
    rows = [
        ("IBAN DE89 3704 0044 0532 0130 00 Please pay", "IBAN [ACCOUNT] Please pay"),
        ("DE89370400440532013000 Bank", "[ACCOUNT] Bank"),
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFF", "[ACCOUNT] BIC COBADEFF"),
        ("NO93 8601 1117 947 2024 12 GB82 WEST 1234 5698 7654 32 5 EUR", "[ACCOUNT] 2024 12 [ACCOUNT] 5 EUR"),
        ("ref RO12 DE89 3704 0044 0532 0130 00", "ref RO12 [ACCOUNT]"),
        ("DE89 3704 0044 0532 0130 001", "DE89 3704 0044 0532 0130 001"),
    ]
    docs = spark.createDataFrame(list(enumerate(t for t, _ in rows)), "doc_id int, text string")
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()] == [w for _, w in rows]


def test_local_phones_with_dots_and_words_around_them(spark):
    # Invented contact lines.
    rows = [
        ("call 555.867.5309", "call [LOCAL_PHONE]"),
        ("555-867-5309 is my mobile", "[LOCAL_PHONE] is my mobile"),
        ("phone: 555-867-5309, 555-867-5310", "phone: [LOCAL_PHONE], [LOCAL_PHONE]"),
        ("555.867.5309 is a part", "555.867.5309 is a part"),
        ("555-867-5309" + " " * 40 + "mobile", "555-867-5309" + " " * 40 + "mobile"),
    ]
    docs = spark.createDataFrame(list(enumerate(t for t, _ in rows)), "doc_id int, text string")
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()] == [w for _, w in rows]
