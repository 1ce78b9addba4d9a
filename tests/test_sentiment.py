"""Title mentions and the sentiment model on small made-up posts."""

from __future__ import annotations

import numpy as np

from sluice.plans import sentiment
from tests.helpers import title_index_df, write_tables
from sluice.schemas import TITLE_COLUMNS

POSTS = "post_id bigint, content string, sentiment string"


def _titles(spark, *rows):
    return title_index_df(spark, [tuple(dict(r).get(c) for c in TITLE_COLUMNS) for r in rows])


def test_mentions_need_the_words_in_a_row(spark, out_dir):
    index = _titles(
        spark,
        {"id": 1, "type": "movie", "title": "The Long-Night!"},
        {"id": 2, "type": "tvseries", "name": "Über", "title": "Night"},
        {"id": 3, "type": "movie", "title": "N/A"},
        {"id": 4, "type": "movie", "title": "?!"},
        {"id": 5, "type": "movie", "title": "Long"},
    )
    posts = [
        (1, "the long night, THE LONG NIGHT", " Positive"),
        (1, "the long night, THE LONG NIGHT", " Positive"),  # an exact repeat is the same post
        (1, "the long night", "negative"),
        (2, "the long, dark night of ÜBER", "neutral"),
        (3, "longer thelong night über", None),
        (4, None, "positive"),
    ]
    write_tables(spark, out_dir, title_index=index, posts=spark.createDataFrame(posts, POSTS))
    got = {r["id"]: tuple(r)[3:] for r in sentiment.title_sentiment(spark, out_dir).collect()}
    assert got == {1: (2, 1, 1, 0), 2: (2, 0, 0, 1), 5: (3, 1, 1, 1)}


def test_no_titles_give_no_mentions(spark, out_dir):
    write_tables(spark, out_dir, title_index=_titles(spark), posts=spark.createDataFrame([(1, "a", "positive")], POSTS))
    assert sentiment.title_sentiment(spark, out_dir).count() == 0


def _probabilities(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Softmax regression by plain gradient descent."""
    n, classes = len(y), y.max() + 1
    w, b, truth = np.zeros((x.shape[1], classes)), np.zeros(classes), np.eye(classes)[y]
    rate = 1 / (np.square(x).sum(axis=1).max() / 2 + 1)
    for _ in range(60_000):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        w -= rate * (x.T @ (p - truth) / n + penalty * w)
        b -= rate * (p - truth).mean(axis=0)
    return np.column_stack([w.T, b])


def test_model_reaches_the_minimum_of_the_penalised_loss(spark, out_dir):
    from sluice.plans.text import clean_text_features

    texts = ["good fun film", "great fun", "bad dull film", "awful bad plot", "plain film", "plot of a film", "good plot", "dull"]
    labels = ["good", "good", "bad", "bad", "", None, "Good", "bad"]
    posts = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(zip(texts, labels, strict=True))], POSTS)
    write_tables(spark, out_dir, posts=posts, stop_words=spark.createDataFrame([("of",), ("a",)], "word string"))

    scored, model = sentiment.sentiment_with_model(spark, out_dir)
    got = {r["post_id"]: (r["sentiment"], r["predicted"], r["probability"]) for r in scored.collect()}
    assert [got[i][0] for i in range(8)] == labels

    x = {r["post_id"]: r["features"] for r in clean_text_features(spark, out_dir).collect()}
    classes = ["Good", "bad", "good"]
    known = [i for i in range(8) if labels[i]]
    fitted = _probabilities(np.array([x[i] for i in known]), np.array([classes.index(labels[i]) for i in known]), 0.01)
    for i in range(8):
        z = fitted[:, :-1] @ np.array(x[i]) + fitted[:, -1]
        p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert abs(got[i][2] - p.max()) < 0.01
        assert p[classes.index(got[i][1])] > p.max() - 0.01

    new = model.transform(spark.createDataFrame([("good fun film",)], "cleaned_content string")).first()
    assert new["predicted"] == got[0][1] and abs(max(new["probability"]) - got[0][2]) < 1e-9


def test_posts_without_labels_get_no_prediction(spark, out_dir):
    posts = spark.createDataFrame([(1, "a", None), (2, None, "")], POSTS)
    write_tables(spark, out_dir, posts=posts, stop_words=spark.createDataFrame([], "word string"))
    rows = sentiment.sentiment_model(spark, out_dir).collect()
    assert sorted(map(tuple, rows)) == [(1, None, None, None), (2, "", None, None)]


def test_a_single_label_is_certain(spark, out_dir):
    posts = spark.createDataFrame([(1, "a", "fine"), (2, "b", None)], POSTS)
    write_tables(spark, out_dir, posts=posts, stop_words=spark.createDataFrame([], "word string"))
    rows = sentiment.sentiment_model(spark, out_dir).collect()
    assert sorted(map(tuple, rows)) == [(1, "fine", "fine", 1.0), (2, None, "fine", 1.0)]


def test_evaluation_scores_each_post_by_a_model_of_the_others(spark, out_dir):
    rows = [(i, "great fun" if i % 3 else "bad dull plot", "good" if i % 3 else "bad") for i in range(30)]
    rows += [(31, "great fun", "once"), (32, "great fun", ""), (33, None, None)]
    posts = spark.createDataFrame(rows, POSTS)
    write_tables(spark, out_dir, posts=posts, stop_words=spark.createDataFrame([], "word string"))
    got = {r["sentiment"]: tuple(r)[1:] for r in sentiment.sentiment_evaluation(spark, out_dir).collect()}
    assert {s: row[:3] for s, row in got.items()} == {"good": (20, 21, 20), "bad": (10, 10, 10), "once": (1, 0, 0)}
    assert got["once"][3] == 0 and 0.7 < got["good"][3] < 1

    # The last fold by hand: a model of the other folds scores its posts.
    from sluice.plans.text import read_posts

    train = read_posts(spark, out_dir).where("sentiment != '' and post_id % 5 != 4").withColumnRenamed("content", "cleaned_content")
    model = sentiment.fit_sentiment(train)
    scored = model.transform(spark.createDataFrame([("great fun",)], "cleaned_content string")).first()
    assert scored["predicted"] == "good"

    write_tables(spark, out_dir, posts=posts.where("post_id = 4"))
    assert [tuple(r) for r in sentiment.sentiment_evaluation(spark, out_dir).collect()] == [("good", 1, 0, 0, 0.0)]
