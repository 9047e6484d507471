"""Held-out accuracy, rejection and edge rows of language identification."""

import random
import zlib

from tierlake.llm.language_id import document_languages, in_known_language, known_words, predict, train


def test_held_out_accuracy(spark, sf_medium):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    rows = document_languages(spark, sf_medium).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    judged = [r for r in rows if r.held_out and docs[r.doc_id].lang]
    right = sum(r.lang_pred == docs[r.doc_id].lang for r in judged)
    assert right / len(judged) > 0.97
    assert sum(r.rejected for r in rows) <= 0.02 * len(rows)


def test_edge_rows(spark):
    # Made-up sentences in two languages.
    rows = [(i, f"the house and the garden {i}", "en") for i in range(40)]
    rows += [(i, f"das haus und der garten {i}", "de") for i in range(40, 80)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, None, 0), (2, "", 0), (3, "12 - 34", 0), (4, "the garden", 0), (4, "the garden", 0),
           (None, "der garten", 0), (6, "und das haus " * 30000, 0)]
    found = predict(spark.createDataFrame(odd, "doc_id long, text string, score int"), model).collect()
    by_key = {r.doc_id: r for r in found}
    assert len(found) == 7
    assert [by_key[k].label for k in (1, 2, 3, 4, None, 6)] == ["und", "und", "und", "en", "de", "de"]
    assert by_key[1].rejected and by_key[1].score == 0 and not by_key[6].rejected


# Common words of languages that the test documents are not written in.
FOREIGN = {
    "polish": "nie jest się który jego przez tylko było może jak także czy bardzo wszystko więc jeszcze kiedy "
              "człowiek miasto dzień noc drzewo rzeka książka szkoła dziecko matka ojciec dom woda życie praca",
    "finnish": "joka ovat mutta hän olla tämä niin kuin myös vain sitten kaikki vielä nyt hyvä uusi vanha ihminen "
               "kaupunki päivä yö puu joki kirja koulu lapsi äiti isä talo vesi elämä työ metsä järvi",
    "russian": "что это как его только было может также очень ещё когда человек город день ночь дерево река книга "
               "школа ребёнок мать отец дом вода жизнь работа лес озеро",
}


def test_unknown_languages_go_and_mixed_known_ones_stay(spark, sf_medium):
    rng = random.Random(10)
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "text", "lang")
    clean = [r for r in docs.collect() if r.lang and r.text and len(r.text.split()) >= 30]
    planted = {name: [" ".join(rng.choices(words.split(), k=60)) for _ in range(50)] for name, words in FOREIGN.items()}
    letters = "abcdefghijklmnopqrstuvwxyz"
    planted["letters"] = [" ".join("".join(rng.choices(letters, k=rng.randrange(2, 11))) for _ in range(60)) for _ in range(50)]
    planted["mixed"] = []
    while len(planted["mixed"]) < 50:
        a, b = rng.sample(clean, 2)
        if a.lang != b.lang:
            planted["mixed"].append(" ".join(a.text.split()[:30] + b.text.split()[:30]))
    rows = [(f"{name}", t) for name, texts in planted.items() for t in texts] + [("clean", r.text) for r in clean]
    kept = in_known_language(spark.createDataFrame(rows, "kind string, text string"), train(docs), known_words(docs))
    counts = {r[0]: r[1] for r in kept.groupBy("kind").count().collect()}
    print(counts)
    assert sum(counts.get(name, 0) for name in (*FOREIGN, "letters")) <= 4
    assert counts["mixed"] >= 49 and counts["clean"] >= 0.998 * len(clean)
