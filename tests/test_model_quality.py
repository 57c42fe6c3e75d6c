"""Quality of the learned models on small planted data: recommendations recover held-out products
of the user's own group, and topics separate two disjoint vocabularies.

All users, products and review texts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from docmart.plans import recommender, topics
from docmart.schemas import DOC_SCHEMAS

T0 = dt.datetime(2024, 1, 5, 12)


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, DOC_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")


def _planted_affinities(rng, groups=2, users_per_group=40, products_per_group=30, seen=12, held=3):
    """Each user knows ``seen`` products of its own group; ``held`` more of them are withheld."""
    products = {g: [f"prod_{g}_{i}" for i in range(products_per_group)] for g in range(groups)}
    known, held_out, group_of = {}, {}, {}
    for g in range(groups):
        for u in range(users_per_group):
            user = f"user_{g}_{u}"
            picks = rng.sample(products[g], seen + held)
            known[user], held_out[user], group_of[user] = picks[:seen], picks[seen:], g
    return products, known, held_out, group_of


def test_recommendations_recover_held_out_products(spark, tmp_path):
    rng = random.Random(11)
    products, known, held_out, group_of = _planted_affinities(rng)
    seq = iter(range(1, 10**6))
    lists, reviews = [], []
    for user, items in sorted(known.items()):
        half = len(items) // 2
        for chunk in (items[:half], items[half:]):
            s = next(seq)
            lists.append((f"r{s}", s, T0, user, chunk, T0 - dt.timedelta(hours=s % 48)))
        s = next(seq)
        reviews.append((f"v{s}", s, T0, f"rev_{user}", user, items[0], "fine", "5", "approved", [], T0))
    # Odd rows: exact copies of a delivery, NULL keys, NULL or empty lists, NULL elements, bad ratings.
    lists.append(lists[0])
    s = next(seq)
    lists += [(f"r{s}", s, T0, None, ["prod_0_1"], T0),
              (f"r{s + 1}", s + 1, T0, "user_0_0", None, T0),
              (f"r{s + 2}", s + 2, T0, "user_0_1", [], T0),
              (f"r{s + 3}", s + 3, T0, "user_0_2", [None, known["user_0_2"][0]], T0)]
    reviews += [(f"v{s}", s, T0, "rev_odd_1", "user_1_0", None, "no product", "4", "pending", None, T0),
                (f"v{s + 1}", s + 1, T0, "rev_odd_2", "user_1_1", known["user_1_1"][1], "meh", "n/a", None, None, T0),
                (f"v{s + 2}", s + 2, T0, "rev_odd_3", None, "prod_1_2", "anonymous", "9", "flagged", ["spam"], T0)]
    source = str(tmp_path / "source")
    _write(spark, source, "recommendation_docs", lists)
    _write(spark, source, "review_docs", reviews)

    out = recommender.product_recommender(spark, source, model_dir=str(tmp_path / "model")).collect()
    by_user = {}
    for r in out:
        assert r["user_id"] is not None and r["product_id"] is not None
        by_user.setdefault(r["user_id"], []).append(r["product_id"])
    assert set(by_user) == set(known)
    assert all(len(v) == 10 for v in by_user.values())
    assert not any(p in known[u] for u, ps in by_user.items() for p in ps)

    own_group = sum(p.startswith(f"prod_{group_of[u]}_") for u, ps in by_user.items() for p in ps)
    share = own_group / sum(len(v) for v in by_user.values())
    hits = sum(len(set(ps) & set(held_out[u])) for u, ps in by_user.items())
    hit_rate = hits / sum(len(v) for v in held_out.values())
    # Picked at random from a user's 48 unseen products, 18 of which are in its own group, a product
    # is in the own group with chance 18/48 and a held-out one is among ten picks with chance 10/48.
    # The model must do at least twice as well on both counts.
    unseen = sum(len(p) for p in products.values()) - len(next(iter(known.values())))
    own_unseen = len(next(iter(products.values()))) - len(next(iter(known.values())))
    assert share >= 2 * own_unseen / unseen, share
    assert hit_rate >= 2 * 10 / unseen, hit_rate


@pytest.mark.parametrize("seed", [1, 2, 5])
def test_topics_separate_disjoint_vocabularies(spark, tmp_path, seed):
    rng = random.Random(3)
    vocab = {
        "kitchen": ["pasta", "cheese", "tomato", "garlic", "basil", "pepper", "olive", "bread", "sauce", "onion"],
        "gadget": ["battery", "screen", "charger", "cable", "keyboard", "speaker", "camera", "laptop", "router",
                   "adapter"],
    }
    rows, theme_of = [], {}
    for i in range(400):
        theme = "kitchen" if i % 2 else "gadget"
        words = rng.choices(vocab[theme], k=rng.randint(6, 14))
        rows.append((f"d{i}", i + 1, T0, f"rev{i}", f"u{i % 17}", f"prod_{i % 23}", " ".join(words), "4",
                     "approved", [], T0))
        theme_of[f"rev{i}"] = theme
    # Odd texts: empty, a single space, NULL, emoji and short words.
    n = len(rows)
    for j, text in enumerate(["", " ", None, "\U0001F600 \U0001F44D", "ok no"]):
        rows.append((f"d{n + j}", n + j + 1, T0, f"odd{j}", "u1", "prod_1", text, "3", "pending", None, T0))
    source = str(tmp_path / "source")
    _write(spark, source, "review_docs", rows)

    out = {r["review_id"]: r for r in topics.review_topics(spark, source, k=2, seed=seed,
                                                           model_dir=str(tmp_path / "model")).collect()}
    # Every review has a row; those without a word have no topic, and short words count.
    assert len(out) == len(rows)
    for j in range(4):
        assert tuple(out[f"odd{j}"])[1:] == (None, None, None)
    assert out["odd4"]["topic"] is not None
    labelled = {rid: r["topic"] for rid, r in out.items() if rid in theme_of}
    assert len(labelled) == len(theme_of) and None not in labelled.values()
    agree = sum(1 for rid, t in labelled.items() if (t == labelled["rev0"]) == (theme_of[rid] == "gadget"))
    assert agree / len(labelled) >= 0.95, agree / len(labelled)
    terms = {out["rev0"]["topic_terms"], out["rev1"]["topic_terms"]}
    assert len(terms) == 2
    gadget_terms = out["rev0"]["topic_terms"].split(", ")
    assert set(gadget_terms) <= set(vocab["gadget"]), gadget_terms


def test_topic_count_is_bounded_by_k(spark, sf_small, tmp_path):
    rows = topics.review_topics(spark, sf_small, k=3, model_dir=str(tmp_path)).where(F.col("topic").isNotNull())
    assert {r["topic"] for r in rows.select("topic").distinct().collect()} <= {0, 1, 2}
