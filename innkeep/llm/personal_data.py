"""Find personal data and the terms that would give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Each distinct
value is a protected entity.  Words next to its mentions disclose it as far as
the corpus says so: the information that a word gives about the entity, as a
share of all information there is about it.  Words above a first threshold are
generalised, above a second one removed.  All work is done by SQL functions, in
time that grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.tables import numbered, read, stored

#: Kinds in their order, with patterns that find what a plain greedy search
#: finds but never go back over a long run of characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A sign without which a kind cannot occur, for a quick look at most texts.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "(?:0(?=[0-9]))*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Code points around a mention that count as next to it.
REACH = 100
#: Texts without the entity that each word is assumed to occur in besides those
#: counted, so that a single meeting of two rare words proves less than many do.
UNSEEN = 1
GENERALISE, REMOVE = 0.8, 0.9
#: Items per block of a running total.
BLOCK = 256
#: Code points, more or less, of the pieces in which a text is searched for terms.
PIECE = 1000
#: Bits of the map that tells which keys a join can't match, 64 to a row.
BITS = 2**25
WORD = r"[\p{L}\p{N}]+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # Luhn: from the right, every second digit is doubled and its digits summed.
        backwards = F.reverse(digits)
        doubled = F.translate(backwards, "123456789", "246813579")
        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, k: s + F.when(
            k % 2 == 0, F.substr(doubled, k, F.lit(1))).otherwise(F.substr(backwards, k, F.lit(1))).cast("int"))
        return F.length(digits).between(14, 19) & (total % 10 == 0)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers from 0 on, by an associative ``merge`` such as a sum.

    Each step of a fold copies the list so far; short blocks keep that cheap.
    """
    none = F.expr("cast(array() as array<int>)")

    def within(block: Column) -> Column:
        return F.aggregate(block, none, lambda done, x: F.concat(done, F.array(merge(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), x))))

    def after(done: Column, block: Column) -> Column:
        return F.struct(merge(done["at"], F.element_at(block, -1)).alias("at"),
                        F.concat(done["all"], F.array(F.transform(block, lambda x: merge(done["at"], x)))).alias("all"))

    def total(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), lambda k: within(F.slice(values, k, BLOCK)))
        return F.flatten(F.aggregate(blocks, F.expr("struct(0 as at, cast(array() as array<array<int>>) as all)"), after, lambda done: done["all"]))

    return _with(values, lambda v: F.when(F.size(v) > 0, total(v)).otherwise(none))


def spans(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` as an array of ``start``, ``end`` (code points) and ``value``."""
    def placed(values: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), F.length)
        ends = running(F.zip_with(gaps, values, lambda gap, value: gap + F.length(value)), lambda a, b: a + b)
        return F.zip_with(ends, values, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(
        F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")))


def base_spans(text: Column) -> Column:
    """Personal data in ``text``: structs of ``start``, ``kind_no``, ``end``, ``kind`` and ``value`` in order."""
    empty = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def found(k: int, kind: str, pattern: str) -> Column:
        own = spans(text, F.lit(pattern))
        own = F.when(F.contains(text, F.lit(SIGNS[kind])), own).otherwise(empty) if kind in SIGNS else own
        return F.transform(F.filter(own, lambda x: _valid(kind, x["value"])), lambda x: F.struct(
            x["start"].alias("start"), F.lit(k).alias("kind_no"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")))

    return F.sort_array(F.concat(*[found(k, *item) for k, item in enumerate(PATTERNS.items())]))


def _words(column: str) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(column), F.lit(WORD), F.lit(0)))


def _pieces(text: Column) -> Column:
    """``text`` cut into pieces of ``start`` and ``value`` that end at no letter or digit before another."""
    return _with(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+(?:{WORD}+)?"), F.lit(0)), lambda values: F.zip_with(
        running(F.transform(values, F.length), lambda a, b: a + b), values,
        lambda end, value: F.struct((end - F.length(value)).alias("start"), value.alias("value"))))


def _part(wide: Column, start: Column, length: Column | int) -> Column:
    """Code points of a text in UTF-32, where each place is found without reading what is before it."""
    return F.decode(F.substr(wide, 4 * start + 1, F.lit(4) * length), "UTF-32")


def _around(wide: Column, x: Column) -> Column:
    """The whole words within ``REACH`` code points of span ``x``, with what is between them."""
    begin = F.greatest(x["start"] - REACH, F.lit(0))
    before, after = _part(wide, begin, x["start"] - begin), _part(wide, x["end"], REACH)
    return F.concat_ws(" ", F.when(begin > 0, F.regexp_replace(before, f"^{WORD}", "")).otherwise(before),
                       F.when(F.length(after) == REACH, F.regexp_replace(after, f"{WORD}$", "")).otherwise(after))


def likely(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose column ``name`` is among ``keys``, and a few others.

    A join with ``keys`` need not shuffle the rows left out here.  Each key is
    one bit of a broadcast map of limited size, however many keys there are.
    """
    place = F.pmod(F.xxhash64(name), F.lit(BITS))
    slot, bit = F.floor(place / 64), (place % 64).cast("int")
    marks = keys.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = marks.groupBy("slot").agg(F.bit_or("mark").alias("marks"))
    return df.join(F.broadcast(marks), (slot == F.col("slot")) & (F.getbit("marks", bit) == 1)).select(*df.columns)


def disclosing_terms(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """How much each ``term`` next to an entity's ``value`` discloses it.

    ``mentions`` has ``row``, ``value`` and ``around``, ``texts`` has ``text``.
    ``disclosure`` is the pointwise mutual information of term and entity over
    the entity's own information: near 1 if the term hardly occurs without the
    entity, 0 if it tells nothing.  All counts are numbers of texts, so that
    entities with a single mention have disclosing terms as well.
    """
    entities = mentions.select("row", "value").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("n_entity"))
    pairs = stored(mentions.select("row", "value", F.explode(_words("around")).alias("term")).distinct()
                   .groupBy("value", "term").agg(F.count(F.lit(1)).alias("n_both")).join(entities, "value"))
    # Counted before the join, so that each task sends a word once and not once per text.
    counts = texts.select(F.explode(_words("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    share = F.col("n_entity") / (texts.count() + 1)
    known = (F.col("n_both") + UNSEEN * share) / (F.col("n_term") + UNSEEN)
    return pairs.join(counts, "term").select("value", "term", F.greatest(F.lit(0.0), F.log(known / share) / -F.log(share)).alias("disclosure"))


def _outside(found: Column, base: Column) -> Column:
    """The spans of ``found`` that share no code point with one of ``base``."""
    def covered(k: int) -> Column:
        # One byte for each code point up to the last span of a kind, which don't overlap: 1 inside, 0 outside.
        def marks(own: Column) -> Column:
            before = F.concat(F.array(F.lit(0)), F.transform(own, lambda x: x["end"]))
            return F.array_join(F.zip_with(own, F.slice(before, F.lit(1), F.size(own)), lambda x, end: F.concat(
                F.repeat(F.lit("0"), x["start"] - end), F.repeat(F.lit("1"), x["end"] - x["start"]))), "").cast("binary")
        return _with(F.filter(base, lambda x: x["kind_no"] == k), marks)

    return _with(F.array(*map(covered, range(len(PATTERNS)))), lambda kinds: F.filter(found, lambda t: ~F.exists(
        kinds, lambda marks: F.contains(F.substr(marks, t["start"] + 1, t["end"] - t["start"]), F.lit("1").cast("binary")))))


def find_personal_data(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its ``base`` and ``term`` spans.

    Spans are structs of ``start``, ``end`` (code points, end exclusive) and
    ``kind``.  Terms are sought in all texts, outside base spans: they disclose
    an entity also where it is not mentioned.  A null or empty text has no
    spans.  ``row`` names a unique column to carry along; without it rows are
    numbered here, so that repeated rows and rows without an id stay apart.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       *([F.col(row).alias("row")] if row else []))
    docs = docs if row else numbered(docs, "row")

    def mentions_of(base: Column) -> Column:
        return F.when(F.size(base) > 0, _with(F.encode("text", "UTF-32"), lambda wide: F.transform(base, lambda x: F.struct(
            *[x[name].alias(name) for name in ("start", "kind_no", "end", "kind", "value")], _around(wide, x).alias("around")))))

    base = stored(docs.select("doc_id", "row", _with(base_spans(F.col("text")), mentions_of).alias("base")))
    mentions = base.select("row", F.explode("base").alias("x")).select("row", "x.value", "x.around")
    terms = disclosing_terms(mentions, docs.select("text")).filter(F.col("disclosure") >= GENERALISE)
    terms = stored(terms.groupBy("term").agg(F.max("disclosure").alias("d")))
    # Terms are placed where the text is read, so that only their places are shuffled.
    whole = r"(?iu)(?<![\p{L}\p{N}])%s(?![\p{L}\p{N}])"
    # Each text has a number, which keeps the terms of texts with the same id apart.
    pieces = docs.withColumn("number", F.monotonically_increasing_id()).select("row", "number", F.explode(_pieces(F.col("text"))).alias("piece"))
    words = pieces.select("row", "number", "piece", F.explode(_words("piece.value")).alias("term"))
    places = likely(words, terms, "term").select("row", "number", "term", F.col("piece.start").alias("at"), F.explode(
        spans(F.col("piece.value"), F.format_string(whole, "term"))).alias("x"))
    found = places.select("row", "number", "term", (F.col("at") + F.col("x.start")).alias("start"), (F.col("at") + F.col("x.end")).alias("end")).join(terms, "term")
    found = stored(found.groupBy("row", "number").agg(F.sort_array(F.collect_set(F.struct(
        "start", F.lit(len(PATTERNS)).alias("kind_no"), "end", F.when(F.col("d") >= REMOVE, "removed").otherwise("generalised").alias("kind")))).alias("term")))
    none = F.expr("cast(array() as array<struct<start: int, kind_no: int, end: int, kind: string>>)")
    plain = F.coalesce(F.transform("base", lambda x: F.struct(*[x[name].alias(name) for name in ("start", "kind_no", "end", "kind")])), none)
    return base.select("doc_id", "row", plain.alias("base")).join(found.drop("number"), "row", "left").select(
        "doc_id", *([F.col("row").alias(row)] if row and row != "doc_id" else []), "base",
        F.when(F.size("term") > 0, _outside(F.col("term"), F.col("base"))).otherwise(none).alias("term"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with each span replaced by its kind, as in ``[email]``.

    Removed terms leave nothing but ``[]``.  Spans that overlap go together,
    under the kind of the first one.  A null text becomes empty.
    """
    docs = numbered(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), "row")
    marks = find_personal_data(docs, "row").select("row", F.sort_array(F.concat("base", "term")).alias("marks"))

    def replaced(wide: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), running(F.transform("marks", lambda x: x["end"]), F.greatest))

        def piece(x: Column, end: Column) -> Column:
            label = F.concat(F.lit("["), F.when(x["kind"] == "removed", "").otherwise(x["kind"]), F.lit("]"))
            return F.when(x["start"] < end, "").otherwise(F.concat(_part(wide, end, x["start"] - end), label))

        return _with(ends, lambda ends: F.concat(
            F.array_join(F.zip_with("marks", F.slice(ends, F.lit(1), F.size("marks")), piece), ""),
            _part(wide, F.element_at(ends, -1), F.length("text"))))

    return docs.join(marks, "row").select("doc_id", F.when(F.size("marks") > 0, _with(F.encode("text", "UTF-32"), replaced))
                                          .otherwise(F.col("text")).alias("text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its personal data by kind and place, and the terms that disclose it."""
    found = find_personal_data(read(spark, data_dir, "documents", "doc_id", "text"), "doc_id")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS),
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("base", "term"))).alias("spans"))
