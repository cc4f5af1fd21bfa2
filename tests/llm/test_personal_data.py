"""Disclosing terms against a plain computation, and personal data in long texts.  All addresses and numbers are made up for the tests."""

import hashlib
import math
import re

from pyspark.sql import functions as F

from innkeep.llm import personal_data
from test_spread import settings

TEXTS = ["Ask Zarquon Beeble at zb@galaxy.org or the desk", "the desk is open", "the desk, zb@galaxy.org, is open: Zarquon", "Zarquon rests", None, "",
         "the Beeble of old", "write Đan@x.vn or đan@x.vn", "x4111111111111111y 4111111111111111", *["the desk is open or at rest of old"] * 200]


def words(text: str) -> set:
    return set(re.findall(r"[^\W_]+", text.lower()))


def test_disclosure_equals_a_plain_computation(spark):
    near = [("a", 1, "one two"), ("a", 1, "two"), ("a", 2, "two three"), ("b", 2, "three")]
    texts = ["one two", "two three", "three", "three one", "four", "two"]
    found = personal_data.disclosing_terms(spark.createDataFrame(near, "value string, row long, around string"),
                                           spark.createDataFrame([(x,) for x in texts], "text string"))
    wanted = {}
    for value in "ab":
        share = len({r for v, r, _ in near if v == value}) / (len(texts) + 1)
        for term in {w for v, _, x in near if v == value for w in words(x)}:
            both = len({r for v, r, x in near if v == value and term in words(x)})
            known = (both + share) / (sum(term in words(x) for x in texts) + 1)
            wanted[value, term] = max(0.0, math.log(known / share) / -math.log(share))
    got = {(x.value, x.term): x.disclosure for x in found.collect()}
    assert got.keys() == wanted.keys() and all(abs(got[k] - wanted[k]) < 1e-9 for k in got)


def test_terms_of_rare_entities_lie_outside_personal_data(spark):
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()
    terms = {(x.doc_id, TEXTS[x.doc_id][t.start:t.end]) for x in rows for t in x.term}
    # The entity is mentioned twice; its terms count also where it is not mentioned, and common words never do.
    assert {(0, "Zarquon"), (2, "Zarquon"), (3, "Zarquon")} <= terms
    assert not {w.lower() for _, w in terms} & {"the", "desk", "is", "open", "or"}
    for x in rows:
        assert all(t.end <= b.start or b.end <= t.start for t in x.term for b in x.base)


def shuffled(plan) -> int:
    """Rows that the exchanges of a finished plan have written."""
    own = plan.metrics().get("shuffleRecordsWritten") if "Exchange" in plan.nodeName() else None
    return (own.get().value() if own and own.isDefined() else 0) + sum(shuffled(plan.children().apply(k)) for k in range(plan.children().size()))


def test_words_stay_where_they_are_read(spark, monkeypatch):
    rows, keep = [], personal_data.stored

    def watched(df):
        df.collect()
        rows.append(shuffled(df._jdf.queryExecution().executedPlan()))
        return keep(df)

    monkeypatch.setattr(personal_data, "stored", watched)
    common = " ".join(f"word{k}" for k in range(100))
    docs = spark.createDataFrame([(k, common + " Zarquon zb@galaxy.org" * (k == 7)) for k in range(400)], "doc_id long, text string")
    with settings(spark, adaptive_enabled="false", autoBroadcastJoinThreshold="-1"):
        found = personal_data.find_personal_data(docs, "doc_id").filter("size(term) > 0").collect()
    assert [(x.doc_id, [t.kind for t in x.term]) for x in found] == [(7, ["generalised"])]
    # The texts have 40,000 words.
    assert 0 < sum(rows) < 4000


def test_terms_at_the_edges_of_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([(k, x and f"\U0001f600\n{x} {x}") for k, x in enumerate(TEXTS)], "doc_id long, text string")
    whole = personal_data.find_personal_data(docs, "doc_id").orderBy("doc_id").collect()
    monkeypatch.setattr(personal_data, "PIECE", 3)
    assert any(x.term for x in whole) and personal_data.find_personal_data(docs, "doc_id").orderBy("doc_id").collect() == whole


def test_likely_rows_hold_all_keys_and_few_others(spark):
    found = {x.id for x in personal_data.likely(spark.range(100_000), spark.range(0, 100_000, 1000), "id").collect()}
    assert set(range(0, 100_000, 1000)) <= found and len(found) < 200


def test_many_addresses_in_one_text(spark):
    text = "é ann@b.org, " * 3000
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    long, none = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [(x.start, x.end) for x in long.base] == [(13 * k + 2, 13 * k + 11) for k in range(3000)]
    assert none.base == [] and none.term == []
    assert personal_data.sanitised(docs).filter("doc_id = 1").first().text.count("[email], ") == 3000


def test_running_totals(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        values = F.expr(f"transform(slice(sequence(0, 1000), 1, {n}), x -> x * 37 % 101)")
        own = [x * 37 % 101 for x in range(n)]
        row = spark.range(1).select(personal_data.running(values, lambda a, b: a + b), personal_data.running(values, F.greatest)).first()
        assert row[0] == [sum(own[:k + 1]) for k in range(n)] and row[1] == [max(own[:k + 1]) for k in range(n)]


def test_columns_of_the_report(spark, tmp_path):
    rows = [(5, "call +1 (212) 555-0188 or a@b.c"), (6, None), (None, "10.0.0.1")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {x.doc_id: x for x in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert (found[5].n_email, found[5].n_ip, found[5].n_card, found[5].n_phone) == (1, 0, 0, 1)
    assert found[5].base_sha256 == hashlib.sha256(b"phone:5:22,email:26:31").hexdigest()
    assert "phone:5:22" in found[5].spans and found[6].spans == "" and found[None].n_ip == 1
