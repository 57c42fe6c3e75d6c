"""The corpus operators on small built rows, against brute force, exact round trips or held-out rows.

All texts, numbers, addresses and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from docmart.llm import (
    bit_sliced_search, boosted_trees, byte_bpe, language_model, mixing, ngram_trie, pseudonyms, quality_classifier,
    quality_rules, simhash, toxicity, url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, row string, text_hash long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("den", "fir", "gos", "hul", "jat", "vek")]


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns that operators use too."""
    rows = [(1, prose(1), "en", "a", "x", 5), (1, prose(1), "en", "a", "x", 5), (2, prose(1), "en", "a", None, None),
            (3, "", "en", "a", "x", 5), (4, None, None, None, None, None), (None, prose(2), "de", None, "x", 1),
            (5, prose(3, 30_000), "de", "b", "x", 1), (6, " \n\t ", "de", "b", "x", 1), (7, prose(4), None, "b", "x", 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_tokenizer_library_and_decodes(spark, odd, none):
    vocabulary = byte_bpe.read_vocabulary()
    bpe = byte_bpe.ByteBpe(vocabulary)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.rank, special_tokens={})
    draw = random.Random(3)
    letters = "ab eéß\n\t \x1c\x85\xa0'sтп漢🙂²½12_-.,!"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "a" * 3000, " " * 500 + "x", prose(1)]:
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    for docs in (odd, none):
        ids = docs.select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
        back = ids.select("text", byte_bpe.decode(F.col("ids"), vocabulary).alias("b")).collect()
        assert all(bytes(r.b) == (r.text or "").encode() for r in back) and len(back) == docs.count()


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for p in prints[:50]:
        flips = draw.sample(range(64), draw.randint(1, 6))
        prints.append(p ^ sum(1 << b for b in flips))
    prints += prints[:10] + [0, 0, 1 << 63]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = [(i if i != 7 else None, p) for i, p in enumerate(signed)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    least = {g: min((i for i, h in enumerate(group) if h == g and i != 7), default=None) for g in group}
    assert {r.doc_id: r.component_id for r in got} == {r: least[group[i]] for i, (r, _) in enumerate(rows)}


def test_links_between_keep_components_with_few_pairs():
    crowd = np.array([1 << i for i in range(60)], dtype=np.int64)
    links = simhash.links_between(crowd, crowd, 4)
    assert len(links) == 59 and len(np.unique(links[:, 1])) == 1


def test_one_near_duplicate_stays(spark, odd, none):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # The three empty texts are one group, as are the three copies.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 7]
    assert simhash.drop_near_duplicates(none).count() == 0


def test_near_duplicates_with_shared_or_missing_ids(spark):
    near = prose(11, 3000)
    assert 0 < (simhash.fingerprint(near) ^ simhash.fingerprint(near + " end")).bit_count() <= 4
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    shared = simhash.drop_near_duplicates(frame([(1, prose(12)), (1, prose(13)), (2, prose(13))]))
    assert sorted((r.doc_id, r.text) for r in shared.collect()) == sorted([(1, prose(12)), (1, prose(13))])
    assert simhash.drop_near_duplicates(frame([(None, near), (None, near + " end")])).count() == 1


def test_pseudonyms_keep_format_and_links():
    names = pseudonyms.Pseudonyms("test key")
    text = ("Pay 4111 1111 1111 1111 or 4111111111111111, call +1 (212) 555-0143, mail jo.doe@mail.example.com, "
            "born 1980-02-29, from 10.20.30.40, account GB82 WEST 1234 5698 7654 32, id 123-45-6789.")
    new, kinds = names.replace(text)
    assert kinds == ["email", "card", "card", "phone", "date", "ip", "iban", "social"]
    spaced, plain = new.split()[1:5], new.split()[6].strip(",")
    assert "".join(spaced) == plain and pseudonyms.luhn_digit(plain[:-1]) == plain[-1]
    assert names.replace(new)[1] == kinds
    for untouched in ("4111111111111112", "300.1.1.1", "2020-13-45", "", "plain words"):
        assert names.replace(untouched) == (untouched, [])
    assert names.replace(None) == (None, [])


def test_equal_phone_numbers_stay_equal_however_written():
    names = pseudonyms.Pseudonyms("test key")
    for code, forms in (("+1", ("+1 212 555 0143", "+12125550143", "+1 (212) 555-0143")),
                        ("+49", ("+49 30 1234 5678", "+493012345678")), ("+351", ("+351 21 123 4567", "+351211234567"))):
        new = {"".join(c for c in names.replace(f)[0] if c not in " ()-") for f in forms}
        assert len(new) == 1 and new.pop().startswith(code)


def test_no_two_days_share_a_pseudonym():
    names = pseudonyms.Pseudonyms("test key")
    days = [dt.date(1900, 1, 1) + dt.timedelta(days=5 * i) for i in range(14_000)]

    def read(text: str) -> dt.date:
        a, b, year = map(int, text.split("/"))
        return dt.date(year, b, a) if b <= 12 else dt.date(year, a, b)

    month_first = {d: read(names.replace(f"{d:%m/%d/%Y}")[0]) for d in days if d.day > 12}
    day_first = {d: read(names.replace(f"{d:%d/%m/%Y}")[0]) for d in days}
    assert len(set(day_first.values())) == len(days)
    assert all(day_first[d] == new for d, new in month_first.items())


def test_permutation_is_one_to_one():
    names = pseudonyms.Pseudonyms("test key")
    for size in (1, 2, 10, 997):
        assert sorted(names.permute(i, size, "t") for i in range(size)) == list(range(size))


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-200, 200, (300, 8))
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 8), (999, None)]
    frame = spark.createDataFrame(rows, "id long, v array<long>")
    got = bit_sliced_search.top_by_inner_product(frame, frame.where("id % 50 = 0")).collect()
    want = set()
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in got} == want
    assert bit_sliced_search.top_by_inner_product(frame.where("id < 0"), frame).count() == 0


def test_integer_vectors_refuse_missing_parts(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([None, 1.0],), (None,)]
    frame = spark.createDataFrame(rows, "v array<float>")
    assert [r.x for r in frame.select(bit_sliced_search.integer_vector(F.col("v")).alias("x")).collect()] == [
        [128, -1], None, None, None]


def test_monotone_sequences_give_any_entry():
    draw = np.random.default_rng(1)
    for values in ([0], [0, 0, 5], [7] * 200, np.arange(300), sorted(draw.integers(0, 10**6, 500)), [0] * 70 + [10**9]):
        at = draw.permutation(len(values))
        assert np.array_equal(ngram_trie.MonotoneSequence(values)[at], np.array(values)[at])


def brute_force_scores(texts: list[str | None], learned: list[bool], order: int) -> list[tuple[int, float, float]]:
    """(known tokens, score by word counts, score by the model) of each text, from counts of word tuples."""
    split = [language_model.tokens(t) for t in texts]
    counts = Counter(tuple(words[max(0, i - n):i + 1]) for words, use in zip(split, learned, strict=True) if use
                     for i in range(len(words)) for n in range(min(order, i + 1)))
    norm = sum(c for k, c in counts.items() if len(k) == 1) + language_model.SMOOTHING * (
        sum(len(k) == 1 for k in counts) + 1)
    out = []
    for words in split:
        base = model = known = 0
        for i, word in enumerate(words):
            p = (counts[word,] + language_model.SMOOTHING) / norm
            base, known = base + np.log10(p), known + (counts[word,] > 0)
            for n in range(1, min(order, i + 1)):
                ngram = tuple(words[i - n:i + 1])
                p = (counts[ngram] + language_model.PRIOR * p) / (counts[ngram[:-1]] + language_model.PRIOR)
            model += np.log10(p)
        out.append((known, base, model))
    return out


@pytest.mark.parametrize("order,shard_tokens", [(3, 50), (2, 1_000_000)])
def test_language_model_equals_brute_force(spark, monkeypatch, order, shard_tokens):
    texts = [None, "", " ", "The cat sat", *(prose(i, 40) for i in range(30)), *["the cat sat on the mat"] * 9, "é ü the"]
    docs = spark.createDataFrame([(i, t, i % 4 != 0) for i, t in enumerate(texts)], "doc_id long, text string, use boolean")
    got = {r.doc_id: r for r in language_model.score(docs.repartition(5), F.col("use"), order, shard_tokens).collect()}
    want = brute_force_scores(texts, [i % 4 != 0 for i in range(len(texts))], order)
    assert len(got) == len(texts)
    for i, (known, base, model) in enumerate(want):
        assert got[i].n_known == known and got[i].n_tokens == len(language_model.tokens(texts[i]))
        assert (got[i].base_score, got[i].score) == pytest.approx((base, model))


def test_language_model_splits_many_texts_like_one():
    texts = [None, "", " ", "a", "  A b\tc\n\n d ", "é x \x1c y\x85 z\xa0w", "a\x0b\x0cb\r\n", "\x1f a\x00b", "ÀB C"]
    split = language_model._split(pa.array(texts, pa.string())).to_pylist()
    assert [[w.encode() for w in words] for words in split] == [language_model.tokens(t) for t in texts]


def test_language_model_takes_little_disk(spark):
    """Files that a run leaves for its exchanges, against the texts; the words are made up for the test."""
    draw = np.random.default_rng(5)
    words = np.array(["".join(draw.choice(list("aeinorst"), 2 + i % 9)) for i in range(50_000)])
    picked = words[(len(words) ** draw.random(600_000)).astype(int) - 1].reshape(-1, 400)
    texts = [" ".join(row) for row in picked.tolist()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(filter(None, disk.getAllFiles().mkString("\n").split("\n")))
    before = files()
    assert language_model.score(docs, F.col("doc_id") % 10 > 0).count() == len(texts)
    assert sum(os.path.getsize(f) for f in files() - before if os.path.exists(f)) < 2 * sum(map(len, texts))


def test_language_model_joins_small_batches_into_chunks(monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 10)
    batches = [pa.record_batch({"text": pa.array(t, pa.string())})
               for t in (["abc", None], [], ["defg", "hij", "k"], ["l" * 25, ""])]
    assert [c["text"].to_pylist() for c in language_model._chunks(iter(batches))] == [
        ["abc", None, "defg", "hij"], ["k", "l" * 25], [""]]


def test_language_model_of_odd_rows(spark, odd, none):
    assert language_model.score(odd, F.col("doc_id") > 1).count() == odd.count()
    assert language_model.score(odd, F.lit(False)).count() == odd.count()
    assert language_model.score(none, F.lit(True)).count() == 0


def test_trees_learn_held_out_rows():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(2000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = boosted_trees.fit(x[:1500], y[:1500])
    assert ((model.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert boosted_trees.fit(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_quality_and_toxicity_on_held_out_documents(spark, odd, none):
    rows = [(i, prose(i).replace(" ", "### ") if i % 4 == 0 else prose(i) + (" you lousy fool." if i % 5 == 0 else ""))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"), (
        (F.col("doc_id") % 5 == 0) & (F.col("doc_id") % 4 != 0)).cast("int").alias("toxic"))
    quality = quality_classifier.fit_quality(docs, labels)
    model = toxicity.fit_toxicity(docs, labels)
    held = docs.where("doc_id >= 300").select(
        "doc_id", quality_classifier.quality_score(quality, F.col("text")).alias("q"),
        toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert np.mean([(r.q > 0.5) == (r.doc_id % 4 != 0) for r in held]) > 0.95
    assert np.mean([(r.t.score > 0.3) == (r.doc_id % 5 == 0 and r.doc_id % 4 != 0) for r in held]) > 0.95
    found = [s.sentence for r in held for s in r.t.offending]
    assert found and all("lousy" in s for s in found)
    for frame in (odd, none):
        scores = frame.select(quality_classifier.quality_score(quality, F.col("text")).alias("q"),
                              toxicity.toxicity(model, F.col("text")).alias("t")).collect()
        assert len(scores) == frame.count() and all(0 <= r.q <= 1 and 0 <= r.t.score <= 1 for r in scores)
    assert toxicity.fit_toxicity(none, labels).score("lousy") == 0


def test_rates_meet_targets(spark, none):
    members = spark.createDataFrame([(700, [100, 0]), (200, [0, 100]), (100, [50, 50]), (0, [100, 0])],
                                    "tokens long, percents array<int>")
    rate = mixing.fit_rates(members, {"en": 0.5, "de": 0.5}, rounds=200).of(F.col("percents"))
    total = members.select(*(F.sum(F.col("tokens") * rate * F.col("percents")[k] / 100) for k in (0, 1))).first()
    assert total[0] == pytest.approx(total[1], rel=0.01)
    assert members.where(rate < 1).count() == 0
    model = mixing.fit_domains(none.select("text", F.col("lang").alias("domain")), ["en", "de"])
    assert none.select(mixing.membership(model, F.col("text"))).count() == 0


def test_rare_domains_reach_their_target(spark):
    # The last domain needs six uses of each document.
    targets = {"en": 0.5, "de": 0.2, "es": 0.15, "fr": 0.15}
    members = spark.createDataFrame([(8000, [100, 0, 0, 0]), (800, [0, 100, 0, 0]), (800, [0, 0, 0, 100]),
                                     (400, [0, 0, 100, 0])], "tokens long, percents array<int>")
    rate = mixing.fit_rates(members, targets).of(F.col("percents"))
    used = [r[0] for r in members.select(F.col("tokens") * rate, "percents").orderBy(F.col("percents").desc()).collect()]
    assert np.array(used) / sum(used) == pytest.approx(list(targets.values()), rel=0.01)


def test_rule_counts(spark, odd, none):
    text = "a b c x a b c\n\n a b c x a b c\nq # |\nq # |\n"
    row = quality_rules.with_text_counts(spark.createDataFrame([(1, text, "en", "s")], DOCS.split(", row")[0])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (20, 20, 4, 1)
    assert row.n_repeat_words == 20
    judged = {r.doc_id: r for r in quality_rules.judge(odd).collect()}
    assert judged[1].kept and judged[5].n_words == 30_000 and not judged[3].kept and judged[4].base_failed
    assert quality_rules.judge(odd).count() == odd.count() and quality_rules.judge(none).count() == 0


@pytest.mark.parametrize("junk", [40, 60])
def test_a_large_source_of_junk_does_not_lift_its_limit(spark, junk):
    # Made-up measures: a third of all rows come from "spam", and "forum" uses a few more symbols than "news".
    rows = spark.range(3000).select(
        F.lit("en").alias("lang"), F.element_at(F.array(*map(F.lit, ("spam", "news", "forum"))), (F.col("id") % 3 + 1)
                                                .cast("int")).alias("source"), F.floor(F.col("id") / 3).alias("i"))
    symbols = F.when(F.col("source") == "forum", 0.02).when(
        (F.col("source") == "spam") & (F.col("i") % 100 < junk), 0.75).otherwise(0.0)
    measured = rows.select("lang", "source", symbols.alias("symbol_share"), F.lit(0.0).alias("repeat_share"),
                           F.lit(0.0).alias("dup_line_share"))
    limit = {r.source: r.limit.symbol_share for r in quality_rules.thresholds(measured).collect()}
    assert limit["news"] == pytest.approx(0.03) and limit["forum"] == pytest.approx(0.05) and limit["spam"] < 0.3


def test_blocks_reach_aliases_but_not_explicit_allows(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://Bad.net/x?q=1", ""), (2, "https://a.org/1#top", link.format("http://bad.net/x")),
             (3, "https://b.org/2", '<meta http-equiv="refresh" content="0; url=https://a.org/1">'),
             (4, "https://ok.org/", link.format("http://bad.net/x")), (5, "https://c.org/", None), (6, None, "x"),
             (7, "no address", link.format("http://bad.net/x")), (7, "no address", ""),
             (8, "https://d.org/in/8.html", link.format("9.html?q=1")),
             (9, "https://d.org/in/9.html?q=1", link.format("http://bad.net/x")),
             (10, "https://d.org/up/10", link.format("../in/./9.html?q=1")),
             (11, "https://d.org/11", link.format("mailto:in/9.html")),
             (12, "https://e.org/p?id=1", link.format("http://bad.net/x")), (13, "https://e.org/p?id=2", ""),
             (14, "https://e.org/p", ""), (15, "https://e.org/p?id=1&from=mail", link.format("?id=1#top"))]
    rules = url_filter.rules_table(spark, [("block", "bad.net/"), ("allow", "ok.org/"), ("block", "org/zzz/")])
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(frame, rules).collect()}
    assert got == {1: ("bad.net", "bad.net/", "block"), 2: ("a.org", None, "block"), 3: ("b.org", None, "block"),
                   4: ("ok.org", "ok.org/", "allow"), 5: ("c.org", None, "allow"), 6: ("", None, "allow"),
                   7: ("", None, "allow"), 8: ("d.org", None, "block"), 9: ("d.org", None, "block"),
                   10: ("d.org", None, "block"), 11: ("d.org", None, "allow"),
                   12: ("e.org", None, "block"), 13: ("e.org", None, "allow"), 14: ("e.org", None, "allow"),
                   15: ("e.org", None, "block")}
    assert url_filter.judge(frame.limit(0), rules).count() == 0


def test_native_operators_run_no_python(spark, odd):
    plan = quality_rules.with_text_counts(odd)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_vocabulary_comes_from_the_tokenizer_folder():
    assert len(byte_bpe.read_vocabulary()) == os.path.getsize(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
