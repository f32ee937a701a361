import pytest

from tandemrec.plans import imports

MOVIES = '''genres,movieId,title
Drama|War,1," Say ""hi"", then
leave "
,2,NA
"",3,null
'''


def write(folder, **texts):
    paths = {}
    for name, text in texts.items():
        path = folder / f"{name}.txt"
        path.write_bytes(text.encode())
        paths[name] = str(path)
    return paths


def test_csv_fields_come_back_exactly(spark, tmp_path):
    paths = write(tmp_path, movies=MOVIES, links="movieId,imdbId,tmdbId\n1,0012,\n1,0012,\n")
    tables = imports.import_ratings(spark, paths, str(tmp_path / "out"))
    assert sorted(map(tuple, tables["movies"].collect())) == [
        (1, ' Say "hi", then\nleave ', "Drama|War"), (2, "NA", None), (3, "null", None)]
    assert [tuple(r) for r in tables["links"].collect()] == [(1, "0012", None)] * 2


def test_bad_rating_files_raise(spark, tmp_path):
    out = str(tmp_path / "out")
    paths = write(tmp_path, ratings="userId,movieId,rating,timestamp\n1,2,good,5\n", movies="movieId,title\n1,a\n")
    with pytest.raises(Exception, match="rating is not numeric: good"):
        imports.import_ratings(spark, paths, out, ["ratings"])
    with pytest.raises(ValueError, match="genres"):
        imports.import_ratings(spark, paths, out, ["movies"])
    with pytest.raises(KeyError):
        imports.import_ratings(spark, paths, out, ["films"])
    with pytest.raises(FileNotFoundError):
        imports.import_ratings(spark, {"tags": str(tmp_path / "none.csv")}, out)


def test_tsv_quotes_count_only_at_the_start(spark, tmp_path):
    paths = write(tmp_path, behaviors_train="1\tU1\t\t\tN1-1\n",
                  news_train='N1\tnews\tworld\tA "big" day\t\thttp://a\t[{"a": "b"}]\t\n'
                             'N2\tnews\tworld\t"""Tab\there"""\tx\thttp://b\t\t\n')
    news = imports.import_impressions(spark, paths, str(tmp_path / "out"))
    assert sorted(map(tuple, news.collect())) == [
        ("train", "N1", "news", "world", 'A "big" day', "", "http://a", '[{"a": "b"}]', ""),
        ("train", "N2", "news", "world", '"Tab\there"', "x", "http://b", "", "")]
    log = spark.read.parquet(str(tmp_path / "out" / "behaviors_train.parquet")).collect()
    assert [tuple(r) for r in log] == [(1, "U1", None, None, "N1-1")]
    with pytest.raises(FileNotFoundError):
        imports.import_impressions(spark, {"news_train": paths["news_train"]}, str(tmp_path / "out"))
