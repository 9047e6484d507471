"""Personal data against a plain search; all addresses and numbers are made up."""

import hashlib
import re

from tierlake.llm.disclosure import PATTERNS, personal_data, sanitise

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_entities_equal_a_plain_search(spark):
    texts = [None, "", "a@b.c@d.e_x@f.g-h.i", "é😀 x@y.zz, 1.2.3.4.5.6.7.8", "0255.1.1.256 000.0.0.0 999.1.2.3.4",
             "4111 1111 1111 1111", "4111-1111-1111-11112", "+1 (555) 010-9999 4111111111111111",
             "+49 170 5550199((", "+" * 50 + "1 2", "1.2.3.4" * 300, "x" * 4000 + "@", "1" * 4000,
             "a@b" + ".c" * 50_000, "7 " * 30_000, "a.b@c", "@a.b", "me@my.org\nhim@his.org"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2, texts[2])], "doc_id long, text string")
    got = sanitise(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.found] == expected(texts[r.doc_id]), texts[r.doc_id][:60]
        assert not expected(r.clean_text) or r.doc_id in (8, 9)
    assert sanitise(docs.limit(0)).count() == 0


def test_terms_that_reveal_an_entity(spark):
    rows = [(i, f"Write to Zebulon the common clerk at zeb@made-up.example about item {i}", None) for i in range(5)]
    rows += [(i, "the common clerk will write about the item", None) for i in range(5, 60)]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string, found string")).collect()}
    assert [s.match for s in got[0].terms] == ["Zebulon"]
    assert got[0].clean_text == "Write to  the common clerk at [EMAIL] about item 0"
    assert got[7].terms == [] and got[7].clean_text == rows[7][1]


def test_terms_that_go_with_addresses_used_once(spark):
    far = "the common clerk will write about the item " * 5
    rows = [(i, f"Kim {far} user{i}@made-up{i}.example") for i in range(6)]
    rows += [(6, f"Quillon {far} 10.20.30.40")] + [(i, far) for i in range(7, 200)]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.match for s in got[i].terms] == ["Kim"] for i in range(6))
    assert [s.match for s in got[6].terms] == ["Quillon"] and got[7].terms == []


def test_rare_words_go_only_if_they_stand_like_names_beside_addresses(spark):
    names = ["Zebulon", "Quillon", "Ottokar", "Philomena"]
    rows = [(10 * n + i, f"please ask {name} at u{n}{i}@made-up.example for the usual {'xyzw'[i]} list")
            for n, name in enumerate(names) for i in range(4)]
    rows += [(100, "A peculiar gadget came with sundry widgets and many an obscure trinket for the usual list. "
                   "please ask Balthasar at only@one.example for the usual list")] * 2
    rows += [(None, rows[-1][1]), (None, None)]
    rows += [(i, f"the usual list came with many a word{i} and please ask for it at the desk") for i in range(200, 500)]
    got = sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        gone = [s.match for s in r.terms]
        if r.doc_id is not None and r.doc_id < 100:
            assert gone == [names[r.doc_id // 10]]
        elif r.doc_id == 100 or "gadget" in r.clean_text:
            assert gone == ["Balthasar"]
        else:
            assert gone == []


def test_whole_table(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = personal_data(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r.doc_id])
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(w[0] == k for w in want) for k in PATTERNS]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.spans.startswith(joined)
