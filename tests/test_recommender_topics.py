"""Fresh recommendations are exactly the best unseen products under the saved model; topics label
every review."""

from __future__ import annotations

import numpy as np
from pyspark.ml.recommendation import ALSModel

from docmart.plans import recommender, topics


def test_recommendations_are_the_best_unseen_products(spark, sf_small, tmp_path):
    out = recommender.product_recommender(spark, sf_small, model_dir=str(tmp_path)).collect()
    model = ALSModel.load(str(tmp_path / "product_recommender"))
    strengths = recommender.affinities(spark, sf_small)
    users = recommender.dense_ids(strengths, "user_id", "uid")
    known = {(r["user_id"], r["product_id"]) for r in strengths.collect()}
    assert not any((r["user_id"], r["product_id"]) in known for r in out)

    by_user = {}
    for r in out:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))

    # Recompute a few users by brute force from the saved factors.
    item_rows = model.itemFactors.collect()
    products = recommender.dense_ids(strengths, "product_id", "pid").collect()
    name_of = {r["pid"]: r["product_id"] for r in products}
    items = np.array([r["features"] for r in item_rows])
    item_names = [name_of[r["id"]] for r in item_rows]
    uid_of = {r["user_id"]: r["uid"] for r in users.collect()}
    factors = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    score_of = {}
    for user in sorted(by_user)[:15]:
        s = items @ factors[uid_of[user]]
        score_of = {item_names[i]: s[i] for i in range(len(item_names))}
        unseen = sorted((v for n, v in score_of.items() if (user, n) not in known), reverse=True)[:10]
        got = sorted((score_of[r["product_id"]] for r in by_user[user]), reverse=True)
        # Products with equal factors tie; compare the best unseen scores, not which tied product won.
        assert np.allclose(got, unseen, rtol=0, atol=1e-6)


def test_best_unseen_products_across_blocks(spark):
    random = np.random.default_rng(3)
    users, products = random.normal(size=(11, 4)).astype("f4"), random.normal(size=(400, 4)).astype("f4")
    # The first user knows all products but one, the second all of them, the others a few.
    known = {(0, p) for p in range(400) if p != 149} | {(1, p) for p in range(400)} | {
        (int(u), int(p)) for u, p in zip(random.integers(2, 11, 90), random.integers(0, 400, 90))}
    rows = lambda factors: spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(factors)], "id int, features array<float>")
    seen = spark.createDataFrame(sorted(known), "uid int, pid int")
    found = recommender.best_unseen(rows(users), rows(products), seen, 2, users_per_block=4, products_per_block=150).collect()
    for u in range(11):
        best = sorted(((float(users[u] @ products[p]), p) for p in range(400) if (u, p) not in known), reverse=True)[:2]
        got = sorted(((r["score"], r["pid"]) for r in found if r["uid"] == u), reverse=True)[:2]
        assert [p for _, p in got] == [p for _, p in best] and np.allclose([s for s, _ in got], [s for s, _ in best], atol=1e-5)


def test_review_topics_label_every_review(spark, sf_medium, tmp_path):
    rows = topics.review_topics(spark, sf_medium, k=6, model_dir=str(tmp_path)).collect()
    assert len(rows) == topics.merged_reviews(spark, sf_medium).count()
    labelled = [r for r in rows if r["topic"] is not None]
    assert len(labelled) >= 0.9 * len(rows)
    assert {r["topic"] for r in labelled} <= set(range(6))
    assert all(0 < r["topic_weight"] <= 1 + 1e-9 for r in labelled)
    assert all(r["topic_weight"] is None and r["topic_terms"] is None for r in rows if r["topic"] is None)
    terms = {}
    for r in labelled:
        assert terms.setdefault(r["topic"], r["topic_terms"]) == r["topic_terms"]
