from tandemrec.operators import features as feat


def train_rows(spark, data):
    return spark.createDataFrame(
        data, "user_id long, item_id long, rating double, label int, timestamp long")


def test_user_features_ratio_and_span(spark):
    df = train_rows(spark, [(1, 10, 5.0, 1, 100), (1, 11, 4.0, 1, 150), (1, 12, 4.5, 1, 200),
                            (1, 13, 1.0, 0, 120), (2, 10, None, 0, 50)])
    out = {r.user_id: r for r in feat.user_features(df).collect()}
    assert out[1].user_positive_ratio == 0.75
    assert out[1].user_activity_span == 100
    assert out[1].user_active_days_approx == 100 / 86400
    assert out[2].user_rating_count == 0 and out[2].user_positive_ratio is None
    assert out[2].user_std_rating == 0.0


def test_competition_rank_of_counts(spark):
    data = []
    for item, n in ((1, 5), (2, 3), (3, 3), (4, 1)):
        data += [(u, item, 4.0, 1, u) for u in range(n)]
    movies = spark.createDataFrame([(1, "a", "Drama|Comedy"), (2, "b", None), (3, "c", ""),
                                    (4, "d", "Comedy|")], "movieId long, title string, genres string")
    out = {r.item_id: r for r in feat.item_features(train_rows(spark, data), movies).collect()}
    assert [out[i].item_popularity_rank for i in (1, 2, 3, 4)] == [1, 2, 2, 4]
    assert (out[1].item_genres, out[1].item_genre_count) == ("Drama|Comedy", 2)
    assert (out[2].item_genres, out[2].item_genre_count) == ("(no genres listed)", 0)
    assert (out[3].item_genres, out[3].item_genre_count) == ("(no genres listed)", 0)
    assert out[4].item_genre_count == 2


def test_genre_explode_keeps_parts_as_they_are(spark):
    movies = spark.createDataFrame(
        [(1, "a", "Drama|Drama"), (2, "b", "Comedy|"), (3, "c", ""), (4, "d", None),
         (5, "e", "(no genres listed)")], "movieId long, title string, genres string")
    got = sorted(((r.movieId, r.genre) for r in feat.genre_explode(movies).collect()),
                 key=lambda t: (t[0], t[1] or ""))
    assert got == [(1, "Drama"), (1, "Drama"), (2, ""), (2, "Comedy"), (3, ""), (4, None),
                   (5, "(no genres listed)")]
