"""Language model, quality, personal data and shards. All small texts are made up for the tests."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeaudit.llm import character_model, language_model, personal_data, quality_rules, sharding
from lakeaudit.llm.common import read_table
from lakeaudit.llm.quality_classifier import classify

WORD = r"[^\x20\x09-\x0D]+"


def token_lists(rows: list[tuple]) -> list[tuple]:
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    return [(i, [*re.findall(WORD, low(t)), "\n"], zlib.crc32(str("" if i is None else i).encode()) % 10 == 0) for i, t in rows]


def expected_scores(rows: list[tuple]) -> list[tuple]:
    texts = token_lists(rows)
    words = Counter(w for _, t, held in texts if not held for w in t)
    pairs = Counter(p for _, t, held in texts if not held for p in zip(t, t[1:]))
    n, v = sum(words.values()), len(words)
    single = lambda w: (words[w] + 0.1) / (n + 0.1 * (v + 1))

    triples = Counter(p for _, t, held in texts if not held for p in zip(t, t[1:], t[2:]))
    by_word, by_pair = language_model.SHORTER

    def step(a: str | None, b: str | None, c: str) -> float:
        """What follows ``a b``: by the automaton, from the longest state down to the root."""
        if a is not None and pairs[a, b] >= language_model.SEEN:
            return (triples[a, b, c] + by_pair * step(None, b, c)) / (pairs[a, b] + by_pair)
        if b is not None and words[b]:
            return (pairs[b, c] + by_word * single(c)) / (words[b] + by_word)
        return single(c)

    return [
        (i, held, len(t), sum(words[w] > 0 for w in t), n,
         sum(math.log10(single(w)) for w in t), sum(math.log10(step(*s)) for s in zip([None, None, *t], [None, *t], t)))
        for i, t, held in texts
    ]


def same_scores(found: list, rows: list[tuple]) -> None:
    key = lambda r: (str(r[0]), r[2], r[3], round(r[5], 6))
    for a, b in zip(sorted(map(tuple, found), key=key), sorted(expected_scores(rows), key=key), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_scores_equal_plain_counts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 5_000)  # many blocks and ranges of keys
    monkeypatch.setattr(language_model, "RANGE_KEYS", 10_000)
    docs = read_table(spark, sf0001, "documents")
    found = language_model.score_texts(docs.repartition(4)).collect()
    same_scores(found, [(r["doc_id"], r["text"]) for r in docs.collect()])


def test_context_helps_on_texts_held_out(spark, sf001):
    own, base = (
        language_model.score_texts(read_table(spark, sf001, "documents"))
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert own > base


def test_scores_of_odd_rows(odd_docs, clashing_docs, no_docs):
    same_scores(language_model.score_texts(clashing_docs).collect(), [(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    assert language_model.score_texts(no_docs).isEmpty()


def test_rule_counts():
    text = "a b c a b c\nx # y\nx # y\n\n"
    assert quality_rules.rule_counts(text) == (12, 12, 2, 1, 12)
    assert quality_rules.rule_counts("é 漢字 a") == (3, 4, 0, 0, 0)
    assert quality_rules.rule_counts("") == (0, 0, 0, 0, 0)


def test_character_probabilities_sum_to_one():
    text = b"the cat sat on the mat, the dog sat on the cat. " * 3
    codes, counts = np.unique(character_model.grams(text), return_counts=True)
    orders = character_model.kneser_ney(codes, counts)
    for context in (b"the", b"sat", b"xyz", b"t q"):
        before = 0
        for c in context:
            before = before << character_model.BITS | int(character_model.CLASSES[c])
        nexts = (np.arange(64, dtype=np.uint32) | np.uint32(before << character_model.BITS)).astype(np.uint32)
        assert (10 ** character_model.score(orders, nexts)).sum() == pytest.approx(1, abs=1e-4)


def test_rules_reject_garbled_text_and_keep_prose(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    good = read_table(spark, sf001, "labels").filter("quality = 1 and toxic = 0")
    prose = docs.join(good, "doc_id", "left_semi").filter("n_chars > 1500 and lang = 'en'")
    plain = prose.orderBy("doc_id").limit(20).withColumn("kind", F.lit("plain"))
    garbled = plain.withColumn("text", F.translate("text", "aeiou thnrsd", "xqzjkvwQXZJK")).withColumn("kind", F.lit("garbled"))
    texts = plain.union(garbled).withColumn("doc_id", F.xxhash64("doc_id", "kind")).cache()
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(docs.unionByName(texts.drop("kind"))).collect()}
    by_kind = {k: [rows[r["doc_id"]] for r in texts.filter(F.col("kind") == k).collect()] for k in ("plain", "garbled")}
    assert sum(r["kept"] for r in by_kind["plain"] if not r["base_failed"]) >= 0.9 * sum(not r["base_failed"] for r in by_kind["plain"])
    assert not any(r["kept"] for r in by_kind["garbled"])


def test_many_copies_do_not_widen_the_band(spark, sf001):
    docs = read_table(spark, sf001, "documents").filter("lang = 'en'")
    labels = read_table(spark, sf001, "labels")
    good = docs.join(labels.filter("quality = 1 and toxic = 0"), "doc_id", "left_semi").filter("n_chars > 1500")
    copied = good.orderBy("doc_id").limit(1)
    n = docs.count() // 2
    # Made up: exact copies, and near copies that differ in the last word.
    copies = copied.crossJoin(spark.range(n).withColumnRenamed("id", "k")).select(
        (F.col("k") + 1_000_000).alias("doc_id"),
        F.when(F.col("k") % 2 == 0, F.col("text")).otherwise(F.concat("text", F.lit(" copy"), "k")).alias("text"),
        "lang", "source", "n_chars",
    )
    alone = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs).collect()}
    among = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs.unionByName(copies)).collect()}
    assert sum(among[i] != kept for i, kept in alone.items()) <= 0.02 * len(alone)
    assert all(among[i] for i in among if i >= 1_000_000)


def test_rules_of_odd_rows(clashing_docs, no_docs):
    rows = quality_rules.judge_quality(clashing_docs).collect()
    assert len(rows) == 11 and all(r["base_failed"] and not r["kept"] for r in rows)
    assert quality_rules.judge_quality(no_docs).isEmpty()


def test_classifier_on_labels_held_out(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    unseen = labels.filter("quality is not null and toxic is not null and doc_id % 4 = 0")
    verdicts = classify(docs, labels.filter("doc_id % 4 != 0")).select("doc_id", "kept")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    right = verdicts.join(unseen, "doc_id").groupBy(good.alias("good")).agg(F.avg((F.col("kept") == good).cast("int"))).collect()
    assert len(right) == 2 and all(share >= 0.9 for _, share in right)


def test_toxic_documents_are_rejected_in_each_language(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    unseen = labels.filter("quality = 1 and toxic is not null and doc_id % 4 = 0")
    verdicts = classify(docs, labels.filter("doc_id % 4 != 0")).select("doc_id", "kept").join(unseen, "doc_id")
    found = verdicts.join(docs.select("doc_id", "lang"), "doc_id").groupBy("toxic", "lang").agg(
        F.count("*").alias("n"), F.sum((~F.col("kept")).cast("int")).alias("rejected")
    ).collect()
    share = lambda rows: sum(r["rejected"] for r in rows) / sum(r["n"] for r in rows)
    toxic = [r for r in found if r["toxic"] == 1]
    assert share(toxic) >= 0.92, found
    assert all(share([r]) >= 0.6 for r in toxic), found
    assert share([r for r in found if r["toxic"] == 0]) <= 0.03, found


def test_classifier_on_odd_rows(spark, clashing_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    assert all(r["kept"] and r["score"] is None for r in classify(clashing_docs, labels).collect())
    many = spark.createDataFrame([(i, int(i > 50), None) for i in range(100)], "doc_id long, quality int, toxic int")
    taught = spark.createDataFrame(
        [(i, "plain words about things" if i > 50 else "buy now buy now !!!", "en", "web", 20) for i in range(100)], no_docs.schema
    )
    rows = classify(taught.union(clashing_docs.select(taught.columns).withColumn("doc_id", F.col("doc_id") + 1000)), many).collect()
    assert len(rows) == 111 and all(r["score"] is not None for r in rows)
    assert classify(no_docs, labels).isEmpty()
    alone = classify(taught, many, most_labelled=60, most_unlabelled=0).collect()  # no others to teach each other with
    assert sum(r["kept"] == (r["doc_id"] > 50) for r in alone) == 100


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def plain_spans(text: str) -> list[tuple]:
    """The strict formats as written, without regard to speed."""
    digits = lambda m: re.sub(r"\D", "", m[0])
    checks = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(k, *m.span()) for k, (p, passes) in checks.items() for m in re.finditer(p, text) if passes(m)]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


# Made up: a card number from payment test pages, addresses of reserved names and numbers.
PARTS = ["ann.lee", "@", "example", ".", "org", "192.0.2.7", "300.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 901820-11", "+1", " ", "-", "7", "x", "٣", "é"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_strict_spans_equal_the_formats(text):
    assert [tuple(s) for s in personal_data.strict_spans(text)] == plain_spans(text)


def test_personal_data_in_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    added = 0
    for r in personal_data.find_personal_data(docs).collect():
        strict = plain_spans(texts[r["doc_id"]])
        spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r["spans"].split(",") if s)]
        assert set(strict) <= set(spans)
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[0] == k for s in strict) for k in personal_data.KINDS]
        added += len(spans) - len(strict)
        assert not plain_spans(personal_data.redact(texts[r["doc_id"]], r["spans"])) or len(strict) > 1
    assert added < 1000


def test_redaction():
    text = "Write to ann.lee@example.org or 192.0.2.7."
    spans = personal_data.spell(personal_data.strict_spans(text))
    assert personal_data.redact(text, spans) == "Write to [email] or [ip]."


def test_personal_data_of_odd_rows(clashing_docs, no_docs):
    rows = personal_data.find_personal_data(clashing_docs).collect()
    assert len(rows) == 11 and all(r["spans"] == "" for r in rows)
    assert personal_data.find_personal_data(no_docs).isEmpty()


def test_trees_learn_from_every_settled_proposal(spark, monkeypatch):
    learned = []

    class Recorded(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorded)
    goal = F.when(F.col("id") < 30_000, (F.col("id") % 2).cast("double"))  # the last ten are not settled
    wide = spark.range(30_010).select(
        F.col("id").alias("row"), F.lit("phone").alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("end"),
        F.array((F.col("id") % 2).cast("double"), F.lit(1.0)).alias("features"), goal.alias("goal"),
    )
    accepted = personal_data._judged(wide)
    held = wide.filter("goal is not null").filter(F.pmod(F.xxhash64(F.lit("held"), "row"), F.lit(4)) == 0).count()
    assert learned == [30_000 - held]
    assert {r["row"] for r in accepted.collect()} == {30_001, 30_003, 30_005, 30_007, 30_009}


def test_shards_are_whole_even_and_stable(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    rows = sharding.shard_documents(docs, sharding.even_tree()).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values()) and sum(map(len, slots.values())) == 20_000
    assert all(1_000 < len(v) < 1_500 for v in slots.values())
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {16} and 900 < len(moved) < 1_500


def test_a_new_weight_moves_documents_only_in_or_out_of_its_subtree(spark):
    tree, heavier = sharding.even_tree(), sharding.even_tree()
    heavier[1][0][9] = 3.0
    rows = spark.range(5_000).select(sharding.shard_of(F.col("id"), tree), sharding.shard_of(F.col("id"), heavier)).collect()
    moved = {(a, b) for a, b in rows if a != b}
    assert moved and all(b in range(8, 16) for _, b in moved)  # into the region that grew,
    assert all(b in range(8, 12) for a, b in moved if a in range(8, 16))  # within it into the rack that grew,
    assert all(b == 9 for a, b in moved if a in range(8, 12))  # and within that into the shard


def test_shards_of_odd_rows(clashing_docs, no_docs):
    rows = sharding.shard_documents(clashing_docs, sharding.even_tree()).collect()
    assert len(rows) == 11 and len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert all(r["size"] == 1 and r["text_crc32"] == 0 for r in rows if r["doc_id"] in (1, 2))
    assert len({(r["shard"], r["slot"]) for r in rows}) == 11
    assert sharding.shard_documents(no_docs, sharding.even_tree()).isEmpty()
