"""Information-theoretic sanitising of personal data.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers.  The
corpus then tells which other terms reveal them.  For an entity ``c`` and a term ``t`` of the
same document,

    disclosure(c, t) = PMI(c, t) / IC(c),   PMI = log2 p(c, t) / (p(c) p(t)),   IC = -log2 p(c)

is 1 when the term occurs only with the entity and about 0 when it says nothing.  ``c`` is also
each group of the entity: its kind, and its mail domain or number prefix.  So a name that goes
with many addresses, each used once, is found too.  Words of too few documents to tell are
judged by how words that stand like them behave, such as names next to an address.  In
documents that hold the entity, terms over one limit are generalised and terms over a higher
one removed.  Everything is a column expression or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.shared_files import stored

LOCAL = "[A-Za-z0-9._%+-]"
#: A run may only be entered at its start or right after the last match: same matches, linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9]|)"
WORD = r"\p{L}[\p{L}\p{M}\p{N}]*+"
#: Words that can reveal an entity: short ones only if written like a name, or in a script without capitals.
TELLING = r"^(?:.{4,}|[\p{Lu}\p{Lt}\p{Lo}].+)$"
INNER_NAME = r"(?<=[\p{Ll}\p{N},;] )[\p{Lu}\p{Lt}][\p{L}\p{M}\p{N}]++"
MARK = "\ufffc"  # stands for an entity while terms are looked up


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(16, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def spans_of(text: Column, pattern: Column, kind: str, valid=lambda match: F.lit(True)) -> Column:
    """Array of valid matches with their places in code points.

    The texts between matches and the matches alternate, so their lengths add up to places.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def place(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["gap"])
        end = start + F.length(p["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(valid(p["match"]), F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast("array<struct<kind: string, start: int, end: int, match: string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, place, lambda s: s["found"])


def entities(text: Column) -> Column:
    """All protected entities of a text, by kind, then place."""
    hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast("array<struct<kind: string, start: int, end: int, match: string>>")
    return F.concat(*[
        F.when(hint.get(k, text.rlike("[0-9]")), spans_of(text, F.lit(p), k, lambda m, k=k: is_valid(k, m)))
        .otherwise(none) for k, p in PATTERNS.items()])


def groups_of(e: Column) -> Column:
    """The entity itself, its mail domain or number prefix, and its kind."""
    match, kind = F.lower(e["match"]), e["kind"]
    wide = F.when(kind == "email", F.substring_index(match, "@", -1)) \
        .when(kind == "ip", F.substring_index(match, ".", 3)) \
        .when(kind == "card", F.substring(_digits(match), 1, 6)).otherwise(F.substring(_digits(match), 1, 4))
    return F.array(F.concat_ws(":", kind, match), F.concat_ws(":", kind, F.lit("group"), wide), kind)


def terms_of(text: Column, near: int) -> Column:
    """Telling words of a text in lower case, with repeats, each with bits for how it stands there.

    ``text`` has ``MARK`` in place of every entity.  Bits: 1 capital, 2 capital inside a
    sentence, 4 before the ``near``-th space from an entity.
    """
    def telling(part: Column) -> Column:
        return F.filter(F.regexp_extract_all(part, F.lit(WORD), F.lit(0)), lambda w: w.rlike(TELLING))

    def bits(words: Column, value) -> Column:
        return F.transform(words, lambda w: F.struct(F.lower(w).alias("term"), value(w).alias("bits")))

    parts = F.split(text, MARK, -1)
    after = F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.substring_index(p, " ", near))
    before = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substring_index(p, " ", -near))
    return F.concat(
        bits(telling(text), lambda w: F.when(w.rlike(r"^[\p{Lu}\p{Lt}]"), 1).otherwise(0)),
        bits(F.regexp_extract_all(text, F.lit(INNER_NAME), F.lit(0)), lambda w: F.lit(3)),
        bits(telling(F.array_join(F.concat(after, before), "\n")), lambda w: F.lit(4)))


def disclosing_terms(docs: DataFrame, holders: DataFrame, limit: float = 0.8, prior: float = 0.5,
                     likely: float = 0.5, class_documents: float = 2.0, near: int = 6) -> DataFrame:
    """``id``, ``term``, ``disclosure`` of terms that reveal an entity of that text.

    ``docs`` has every ``text``; ``holders`` has each text with entities once: ``id``, ``text``,
    ``found`` (the entities) and ``copies`` (rows with that text).  Terms are words in lower case.
    The chance of an entity given a term is smoothed: ``prior`` more documents with the term
    hold the entity as often as all documents do.  It must reach ``likely`` for a term to count.

    One document is no evidence, as each of its rare words occurs with its entities only.  So
    the score of a term leans on its class, the words that stand alike (see ``terms_of``): the
    class counts as ``class_documents`` documents, with the mean score of those of its words
    that several documents share with an entity.
    """
    marked = F.col("text")
    for pattern in PATTERNS.values():
        marked = F.regexp_replace(marked, pattern, MARK)
    terms = stored(holders.select("id", "copies", F.inline(terms_of(marked, near)))
                   .groupBy("id", "copies", "term").agg(F.bit_or("bits").alias("bits"))
                   .where(F.col("bits").isNotNull()), "terms-with-entities")
    mentions = holders.select("id", F.explode(F.array_distinct(F.flatten(F.transform("found", groups_of)))).alias("name"))
    # Entities and groups that stand in the same texts score alike, so they count as one.
    same = mentions.groupBy("name").agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("b")).alias("entity"))
    mentions = stored(mentions.join(same, "name").select("id", "entity").distinct(), "mentions")

    every = docs.select(F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term")) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    known = terms.groupBy("term").agg(F.bit_and("bits").alias("bits"), F.sum(F.col("copies") - 1).alias("again")) \
        .join(every, "term").select("term", "bits", (F.col("n") - F.col("again")).alias("n_term"))
    pairs = terms.join(mentions, "id").select("id", "term", "entity")
    share = F.col("entity.n") / F.lit(float(max(docs.count(), 1)))
    given = (F.col("both") + prior * share) / (F.col("n_term") + prior)
    own = stored(pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).join(known, "term")
                 .withColumn("given", given)
                 .withColumn("own", F.when(share < 1, F.greatest(1 - F.log2("given") / F.log2(share), F.lit(0.0)))
                             .otherwise(0.0)), "scored-terms")
    classes = own.where("both > 1").groupBy("term", "bits").agg(F.max("own").alias("own")) \
        .groupBy("bits").agg(F.avg("own").alias("usual"))  # at most eight rows
    seen = F.col("both") - 1
    leaning = (seen * F.col("own") + class_documents * F.coalesce("usual", F.lit(0.0))) / (seen + class_documents)
    scored = own.where((F.col("own") >= limit) & (F.col("given") >= likely)).join(F.broadcast(classes), "bits", "left") \
        .withColumn("disclosure", F.least("own", leaning)).where(F.col("disclosure") >= limit) \
        .select("entity", "term", "disclosure")
    return pairs.join(scored, ["entity", "term"]).groupBy("id", "term").agg(F.max("disclosure").alias("disclosure"))


def cleaned(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, and removed terms by nothing."""
    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        label = F.when((s["start"] < state["at"]) | (s["kind"] == "removed"), "") \
            .otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.array_append(state["out"], F.concat(gap, label)).alias("out"))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(ordered, start, cut, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", generalise_at: float = 0.8,
             remove_at: float = 0.95, **options) -> DataFrame:
    """Per row: key, ``found`` (entities), ``terms`` (revealing terms) and ``clean_text``.

    Spans hold kind, start and end in code points (end exclusive) and the match.  Terms have
    the kind ``term`` when generalised and ``removed`` when removed.  A null text counts as
    empty and holds nothing.  Keys are only carried along and may be null or repeated; equal
    texts are judged alike and count as one.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("found", entities(F.col("text")))
    holders = stored(rows.where(F.size("found") > 0).withColumn("id", F.md5(F.col("text").cast("binary"))),
                     "texts-with-entities")
    once = holders.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"),
                                     F.first("found").alias("found"))
    terms = disclosing_terms(rows.select("text"), once, limit=generalise_at, **options)
    lists = stored(terms.groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("disclosure") < remove_at, F.col("term")))).alias("general"),
        F.array_sort(F.collect_list(F.when(F.col("disclosure") >= remove_at, F.col("term")))).alias("gone")),
        "revealing-terms")
    none = F.array().cast("array<struct<kind: string, start: int, end: int, match: string>>")

    def places(column: str, kind: str) -> Column:
        return F.when(F.size(column) > 0, spans_of(
            F.col("text"), F.lit(WORD), kind, lambda m: F.array_contains(column, F.lower(m)))).otherwise(none)

    marked = holders.join(lists, "id", "left").select(
        "_key", "text", "found", F.concat(places("general", "term"), places("gone", "removed")).alias("terms"))
    free = F.filter("terms", lambda t: ~F.exists("found", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    marked = marked.withColumn("terms", F.when(F.size("terms") > 0, free).otherwise(F.col("terms")))
    changed = marked.select(F.col("_key").alias(key), "found", "terms",
                            cleaned(F.col("text"), F.concat("found", "terms")).alias("clean_text"))
    return changed.unionByName(rows.where(F.size("found") == 0).select(
        F.col("_key").alias(key), none.alias("found"), none.alias("terms"), F.col("text").alias("clean_text")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms of every document, with a digest of the entities."""
    found = sanitise(spark.read.parquet(f"{data_dir}/documents.parquet"))
    show = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
        F.sha2(show("found").cast("binary"), 256).alias("base_sha256"),
        show(F.concat("found", "terms")).alias("spans"),
        (F.size("found") + F.size("terms")).cast("long").alias("n_spans"), F.size("terms").cast("long").alias("n_terms"),
        F.length("clean_text").cast("long").alias("clean_chars"))
