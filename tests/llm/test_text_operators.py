"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from innkeep.llm import (chat_format, decontamination, exact_copies, main_text, near_copies, packing, personal_data,
                         pseudo_likelihood, quality, repeated_lines)
from innkeep.llm.shingles import word_batches

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdeorstln", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


BASE = [prose(60) for _ in range(12)]
COPIED = [f"{BASE[k]} {WORDS[j]}" for k in range(3) for j in range(12)]
TEXTS = [*BASE, *COPIED, BASE[0], BASE[0].upper(), "", " \n ", None, "one two", "ONE  two", "x" * 3000 + " " + prose(9000),
         "mail a@b.c or +1 (212) 555-0188\n10.0.0.1 é 4111 1111 1111 1111"]
SCHEMA = "doc_id long, text string, row string, kept int, score string, node string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with ids, one row twice, two rows without an id, and columns named like those of the operators."""
    ids = [*range(len(TEXTS)), 3, None, None]
    texts = [*TEXTS, TEXTS[3], TEXTS[5], "alone without an id and without any copy"]
    return spark.createDataFrame([(i, t, "r", 1, "s", None, "en") for i, t in zip(ids, texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_hilbert_curve_visits_every_cell_by_single_steps():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_tokens_equal_the_reference_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = packing.Tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in [*filter(None, TEXTS), "a  b", " a", "a \n b", "   ", "it's  12\n\n x", "<|endoftext|> a", "a <|endoftext|>  b\n<|endoftext|><|endoftext|",
                 "  中\U0001f600"]:
        assert own.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once_and_fills_sequences(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_along_curve(docs, path, 256).toPandas().sort_values(["sequence_id", "offset"])
    sizes = pieces.groupby("sequence_id").length.sum()
    assert (sizes[:-1] == 256).all() and sizes.iloc[-1] <= 256
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    assert all(zlib.crc32(bytes(x.ids)) == x.ids_crc32 and len(x.ids) == 4 * x.length for x in pieces.itertuples())
    tokenizer = packing.Tokenizer(path)
    whole = {k: b"".join(map(bytes, g.sort_values("start").ids)) for k, g in pieces[pieces.doc_id.isin(range(4, len(TEXTS)))].groupby("doc_id")}
    assert whole == {k: np.append(tokenizer.encode(TEXTS[k] or ""), 1).astype("<u4").tobytes() for k in range(4, len(TEXTS))}
    assert packing.pack_along_curve(empty, path).count() == 0


@pytest.mark.parametrize("frequent", [2, 100])
def test_exact_copies(docs, empty, monkeypatch, frequent):
    monkeypatch.setattr(exact_copies, "FREQUENT", frequent)
    found = exact_copies.mark_exact_copies(docs).toPandas()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).toPandas()
    rows["text_sha256"] = [hashlib.sha256(t.encode()).hexdigest() for t in rows.text]
    groups = rows.groupby("text_sha256").doc_id.agg(["max", "size"])
    joined = found.join(groups, on="text_sha256")
    assert len(found) == len(rows) and (joined["size"] == joined.group_size).all()
    assert ((joined["max"] == joined.keep_id) | joined["max"].isna() & joined.keep_id.isna()).all()
    assert (found[found.kept].groupby("text_sha256").size() == 1).all() and found.kept.sum() == len(groups)
    assert exact_copies.mark_exact_copies(empty).count() == 0


@pytest.mark.parametrize("load", [1_000_000, 4000, 800])
def test_near_copies_equal_all_pairs(docs, empty, monkeypatch, load):
    monkeypatch.setattr(near_copies, "LOAD", load)
    rows = [(x.doc_id, shingles(x.text)) for x in docs.collect()]
    roots = list(range(len(rows)))

    def root(k: int) -> int:
        while roots[k] != k:
            k = roots[k]
        return k

    for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(rows), 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            roots[root(a)] = root(b)
    groups: dict[int, list] = {}
    for k, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(k), []).append(doc_id)
    least = [min((i for i in groups[root(k)] if i is not None), default=None) for k in range(len(rows))]
    wanted = sorted((str(i), len(x), str(c)) for (i, x), c in zip(rows, least))
    found = near_copies.mark_near_copies(docs).collect()
    assert sorted((str(x.doc_id), x.n_shingles, str(x.component_id)) for x in found) == wanted
    assert sum(x.kept for x in found) == len(groups)
    assert near_copies.mark_near_copies(empty).count() == 0


def test_linked_texts_meet_below_large_nodes(spark):
    common, texts = prose(140), []
    for _ in range(300):
        shared = prose(20)
        texts += [f"{common} {shared} {prose(22)}" for _ in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    members = rows.select("row", F.lit(178).cast("long").alias("n_shingles"), F.lit(1).cast("long").alias("same"),
                          F.explode(F.sequence(F.lit(1), F.lit(near_copies.TREES)).cast("array<long>")).alias("node"))
    nodes = [set() for _ in texts]
    for x in near_copies._branched(members, rows).collect():
        nodes[x.row].add(x.node)
    assert all(a & b for a, b in zip(nodes[::2], nodes[1::2]))


def test_benchmark_passages_survive_a_changed_word(spark, docs, empty):
    items = [prose(n) for n in (3, 15, 22, 30, 48, 59, 150)]
    changed = [re.sub(r"^(\S+ ){2}", "", x) if k % 2 else x.upper() for k, x in enumerate(items)]
    cut = items[5].split()
    changed[5] = " ".join([*cut[:30], "another", *cut[31:]])
    held = [items[0]] + [f"{prose(40)}\n{x} {prose(30)}" for x in changed[1:]]
    rows = spark.createDataFrame([*enumerate(held), (90, prose(400)), (91, None), (92, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    found = decontamination.benchmark_passages(rows, bench).toPandas()
    assert sorted(zip(found.doc_id, found.item_id)) == [(k, k) for k in range(len(items))]
    assert (found.similarity >= 0.75).all()
    assert decontamination.benchmark_passages(docs, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert decontamination.benchmark_passages(empty, bench).count() == 0


def test_repeated_lines(docs, spark, empty):
    line = "This line of more than twenty signs is everywhere"
    texts = [f"{prose(4)} {k}\n {line.upper() if k % 2 else line}\t\nshort" for k in range(9)] + [None, "", f"{line}\n{line}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x for x in repeated_lines.drop_repeated_lines(rows).collect()}
    assert [found[k].n_dropped for k in range(12)] == [1] * 9 + [0, 0, 0]
    assert found[4].text == texts[4].replace(f" {line}\t\n", "") and found[11].text == texts[11]
    assert found[9].n_lines == 1 and found[9].text == ""
    assert repeated_lines.drop_repeated_lines(docs).count() == docs.count()
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_quality_on_held_out_rows(spark, docs, empty):
    rows = [(k, prose(40) if k % 4 else "!! ".join(prose(40).upper().split()), int(k % 4 > 0)) for k in range(400)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, label int")
    trees = quality.fit_quality(rows, rows.filter("doc_id < 300"))
    scored = quality.score_quality(rows.filter("doc_id >= 300"), trees).toPandas()
    assert ((scored.score >= quality.THRESHOLD) == (scored.label == 1)).mean() > 0.98
    kept = quality.score_quality(docs, trees)
    assert sorted(kept.columns) == sorted(docs.columns) and kept.filter("score between 0 and 1").count() == docs.count()
    unlearned = quality.fit_quality(empty, empty.withColumn("label", F.lit(1)))
    assert quality.score_quality(docs, unlearned).select("score").distinct().count() == 1


def test_personal_data_spans(docs, spark, empty):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    texts = ["a@b.c_x@d.e a@b.c.@d.e.f @@ a@@b.c", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.04 1.1.1.256",
             "10.0.0.1 0.0.0.0 000.1.2.3 8.8.8.0 00256.0.0.1", "é\U0001f600 4111-1111-1111-1111 4111 1111 1111  1111",
             "+1 (212) 555-0188+44 20 7946 0958 +1-- +4111 1111 1111 1111", "1" * 5000 + " " + "a" * 20000 + "@b " + "a@b.c " * 200, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for x in personal_data.find_personal_data(rows).collect():
        wanted = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items())
                        for m in re.finditer(p, texts[x.doc_id] or "") if valid(kind, m[0]))
        assert [(s.start, s.kind_no, s.end) for s in x.base] == wanted
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_terms_that_disclose_an_entity_are_removed(spark):
    texts = [f"Ask Zarquon {word} at zb@galaxy.org or the {word}" for word in WORDS[:6]] + [f"the {prose(20)} or at ask" for _ in range(200)]
    texts.append("Nobody but Zarquon knows the rest")
    found = personal_data.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    first = found.filter("doc_id = 0").first().text
    assert "Zarquon" not in first and "[email]" in first and f"or the {WORDS[0]}" in first
    assert found.filter("doc_id = 20").first().text == texts[20]
    assert found.filter(F.col("doc_id") == len(texts) - 1).first().text == "Nobody but [] knows the rest"


def test_main_text(spark, empty):
    def page(body: str) -> str:
        return ("<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href=/>Home page</a></li></ul></nav>"
                f"<div class='ad'>Buy this now</div>{body}<footer>&copy; all rights and more words</footer></body></html>")

    article = ("<article><h1>A &amp; B</h1><p>First <b>bold</b>\n  words<br>here<p>Second&nbsp;one.</p><form><input>Sign up</form>"
               "<section class='comments'><p>I disagree</p></section></article>")
    pages = [page(f"<article><h1>{prose(3)}</h1><p>{prose(30)}</p></article>") for _ in range(30)]
    rows = [*pages, page(article), page(article.replace("article", "div")), None, "", "<p", "plain text"]
    table = spark.createDataFrame([(k, "u", x, "old") for k, x in enumerate(rows)], "page_id long, url string, html string, text string")
    texts = {x.page_id: x.text for x in main_text.extract_main_text(table, main_text.learn_scores(table)).collect()}
    wanted = "A & B\nFirst bold words here\nSecond one."
    assert texts[0] == "\n".join(re.findall(r"<(?:h1|p)>([^<]*)", pages[0].split("<article>")[1]))
    assert [texts[30], texts[31], texts[32], texts[33], texts[35]] == [wanted, wanted, "", "", "plain text"]
    divs = article.replace("article", "div")
    named = [page(article).replace("<body>", "<body class='right-sidebar sidebar'>"), page(f"<div class='share-price-report no-sidebar'>{divs}</div>"),
             page(f"<form class='social'>{article}</form>"), page(f"<div id=modal><main>{divs}</main></div>"),
             page(f"{divs}<div class='cookie-banner'>{prose(30)}</div>")]
    scores = main_text.learn_scores(table)
    assert [scores.main_text(x) for x in named] == [wanted] * len(named)
    none = table.limit(0)
    assert main_text.extract_main_text(none, main_text.learn_scores(none)).count() == 0


def test_chats_round_trip(spark):
    rows = [(1, 0, "system", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", r"<\| <|<\\|x|><"), (1, 2, "user", None),
            (1, 3, "assistant", "|a\nb<"), (2, None, None, "\U0001f600"), (2, 0, "ro%0A\nle", ""), (None, 1, "assistant", "x"), (None, 1, "assistant", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_conversations(table).withColumn("back", chat_format.read_turns(F.col("formatted"))).collect()
    for chat in chats:
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == chat.conv_id)
        assert [(x.role, x.text) for x in chat.back] == [x[1:] for x in own]
    digests = {x.conv_id: x for x in chat_format.conversation_digests(table).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256((rows[1][3] + rows[3][3]).encode()).hexdigest()
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_chat_layouts(spark):
    records = ['{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}', '{"prompt": "a", "completion": "b"}',
               '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}', '{"output": "b", "instruction": "a"}',
               '{"unknown": 1}', "{broken", None]
    turns = [x.turns for x in chat_format.canonical_turns(spark.createDataFrame([(r,) for r in records], "record string").coalesce(1)).collect()]
    assert [[tuple(t) for t in x] for x in turns[:4]] == [[("user", "a"), ("assistant", "b")]] * 4
    assert turns[4:] == [None] * 3


def test_pseudo_likelihood_tells_rare_words_apart(spark):
    often, once, never = ([f"{name}{k}" for k in range(300)] for name in ("often", "once", "never"))
    texts = [" ".join(f"common{k}" for k in range(pseudo_likelihood.FREQUENT))] * 9 + [" ".join(often)] * 3 + [" ".join(once)]
    model = pseudo_likelihood.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = spark.createDataFrame(list(enumerate([*often, *once, *never])), "doc_id long, text string")
    scores = pseudo_likelihood.score_documents(rows, model).toPandas().sort_values("doc_id").log_likelihood.to_numpy()
    words = np.concatenate([x[3] for x in word_batches(pa.array([*often, *once, *never]))])
    tokens = pseudo_likelihood._tokens(words, model.network.frequent)
    base = {token: score for token, score in zip(tokens[300:600], scores[300:600])}
    for k, (token, score) in enumerate(zip(tokens, scores)):
        if token in base:
            assert score == pytest.approx(base[token] + (np.log(3) if k < 300 else 0), abs=1e-4)


def test_pseudo_likelihood_equals_a_plain_loop(spark):
    texts = [prose(n) for n in (1, 2, 3, 40, 700)] + [" ".join(WORDS[:5] * 300)] * 4
    model = pseudo_likelihood.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    net, counts = model.network, {x.word: x.n for x in model.counts.collect()}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {x.doc_id: x.log_likelihood for x in pseudo_likelihood.score_documents(rows, model).collect()}

    def log_softmax(x: np.ndarray) -> np.ndarray:
        return x - np.log(np.exp(x).sum())

    for doc_id, text in enumerate(texts):
        words = np.concatenate([x[3] for x in word_batches(pa.array([text]))])
        tokens, total = pseudo_likelihood._tokens(words, net.frequent), 0.0
        for k, token in enumerate(tokens):
            near = [tokens[k + s] if 0 <= k + s < len(tokens) else pseudo_likelihood.EDGE for s in pseudo_likelihood.AROUND]
            hidden = np.append(np.tanh(sum(net.inner[j, t].astype(float) for j, t in enumerate(near))), 1)
            member, group = divmod(token, pseudo_likelihood.CLASSES)
            total += log_softmax(hidden @ net.classes)[group] + log_softmax(hidden @ net.members[group])[member]
            if token >= pseudo_likelihood.FREQUENT:
                total += np.log(counts[words.view(np.int64)[k]]) - net.shared[token]
        assert scores[doc_id] == pytest.approx(total, rel=1e-4)


def test_pseudo_likelihood_learns_from_every_word(monkeypatch):
    learned = []
    monkeypatch.setattr(pseudo_likelihood.WindowNetwork, "learn", lambda self, tokens, contexts: learned.extend(tokens.tolist()))
    batch = pa.RecordBatch.from_arrays([pa.array([prose(101), prose(8), None])], ["text"])
    model = pseudo_likelihood.WindowNetwork(np.empty(0, np.int64))
    for turn in range(pseudo_likelihood.PASSES):
        list(pseudo_likelihood._trained(iter([batch, batch]), model, turn))
    words = np.concatenate([x[3] for x in word_batches(batch.column("text"))])
    assert sorted(learned) == sorted(2 * pseudo_likelihood._tokens(words, model.frequent).tolist())


def test_pseudo_likelihood_prefers_word_order(spark, docs, empty):
    cycle = WORDS[:30]
    texts = [" ".join(cycle[(start + k) % 30] for k in range(200)) for start in RANDOM.choices(range(30), k=400)]
    model = pseudo_likelihood.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    mixed = [" ".join(RANDOM.sample(t.split(), 200)) for t in texts[:20]]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*texts[:20], *mixed, "", None])], "doc_id long, text string")
    scores = pseudo_likelihood.score_documents(rows, model).toPandas().set_index("doc_id").sort_index()
    assert scores.per_word[:20].min() > scores.per_word[20:40].max() + 1
    assert (scores.log_likelihood[40:] == 0).all() and scores.per_word[40:].isna().all()
    assert pseudo_likelihood.score_documents(docs, model).count() == docs.count()
    assert pseudo_likelihood.score_documents(empty, pseudo_likelihood.train(empty)).count() == 0
