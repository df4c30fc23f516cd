"""Personal data against a plain search; all addresses and numbers are made up for the test."""

import re

from clickwise.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def check(spark, texts):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    rows = private_data.find_private_data(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.is_base] == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_made_up_texts(spark):
    check(spark, [
        None, "", "nothing", "é漢😀 a.b@c.de, x@y, a@b.c_d@e.f @ @@ a@@b.cc", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255",
        "4111 1111 1111 1111 4111-1111-1111-1112 +1 (555) 010-9999 (555) 010-9999", "+1 23 +123456789012345678 ++12345678901",
        "9" * 5000, "a" * 20000 + "@", "1 " * 3000, "4111111111111111" * 3, "a@b.cc" * 300, "tel +44 20 7946 0958\n10.0.0.1 me@host.org",
    ])
    check(spark, [])


def test_documents(spark, sf0001):
    check(spark, [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()])


# What the fixed formats miss, by kind, and numbers that are no personal data; all made up.
FURTHER = [
    ("phone", "please call (555) 010-9214 today", "(555) 010-9214"), ("phone", "my number, 555-010-7788, is new", "555-010-7788"),
    ("phone", "Tel. 030 5550 1234", "030 5550 1234"), ("phone", "mobile: 5550104321", "5550104321"), ("phone", "(555) 010 0001", "(555) 010 0001"),
    ("phone", "office 555.010.3030.", "555.010.3030"), ("email", "write to rené@poste.fr soon", "rené@poste.fr"),
    ("email", "或 王芳@例子.cn 吧", "王芳@例子.cn"), ("card", "card 4012.8888.8888.1881 ok", "4012.8888.8888.1881"),
    ("card", "paid by 3782 - 822463 - 10005", "3782 - 822463 - 10005"),
]
HARMLESS = [
    "born on 1984-11-23", "between 09:15:00 and 10:45:30", "it cost 1,234,567.89 in all", "ISBN 978-0-306-40615-7", "see pages 123-145",
    "order 4111111111111112", "zip 90210-1234", "version 10.20.300.4000", "in 1914/1918, 1939/1945", "thanks @user77 and @you", "12, 14, 16, 18",
    "key 2abc3ff2ca8fb1e4c565a0eb83815530a948b", "total 1234567", "a = 5550104321", "25/12/2024",
]


def test_further_forms_are_found_and_harmless_numbers_left(spark):
    texts = [t for _, t, _ in FURTHER] + HARMLESS
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans if not s.is_base] for r in private_data.find_private_data(documents).collect()}
    right = {kind: [(kind, span) in found[i] for i, (own, _, span) in enumerate(FURTHER) if own == kind] for kind in ("phone", "email", "card")}
    wrong = [(texts[i], spans) for i, spans in found.items() if i >= len(FURTHER) and spans]
    recall = {kind: sum(own) / len(own) for kind, own in right.items()}
    assert min(recall.values()) >= 0.8 and len(wrong) <= 1, (recall, wrong, found)
