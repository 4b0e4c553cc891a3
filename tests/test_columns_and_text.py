import datetime as dt

from pyspark.sql import functions as F

from ratingkit.functions.columns import release_year, split_tags, utc_date
from ratingkit.sources.text import parse_catalog_lines, parse_rating_lines


def test_release_year_reads_end_of_title(spark):
    titles = [
        ("A (1995)", 1995), ("A (1995) ", 1995), ("B (a.k.a. C) (2000)", 2000), ("X (2001-2003)", -2003),
        ("Odyssey 2001", None), ("Room (12)", None), ("No Year", None), ("2012", 2012), (None, None),
        ("Été (1995)", 1995), ("Короткий (1987)", 1987), ("電影 (2004)", 2004), ("ab", None),
    ]
    df = spark.createDataFrame(titles, "title string, expected int")
    got = df.select("expected", release_year("title").alias("y")).collect()
    assert [r.y for r in got] == [r.expected for r in got]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(-1,), (86399,), (86400,)], "ts bigint")
    got = [r.d for r in df.select(utc_date("ts").alias("d")).collect()]
    assert got == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def test_split_tags_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("A|B",), ("",), ("A||B",), (None,)], "g string")
    got = [r.t for r in df.select(split_tags("g").alias("t")).collect()]
    assert got == [["A", "B"], [""], ["A", "", "B"], None]


def test_parse_rating_lines_valid_and_quarantined(spark):
    # Made-up drop lines, with the kinds of damage real drop files carry.
    lines = [
        (1, "f", "1::2::4.5::946684800"), (2, "f", "1::2::4.5::946684800\r"), (3, "f", "﻿3::4::5::10"),
        (4, "f", ""), (5, "f", "userId::movieId::rating::timestamp"), (6, "f", "1::2::3"), (7, "f", "1::2::3::4::5"),
        (8, "f", "u1::2::3::4"), (9, "f", "1.0::2::3::4"), (10, "f", "1::2::3,5::4"), (11, "f", "1::2::NaN::4"),
        (12, "f", "1::2::::4"), (13, "f", " 1::2::3::4"), (14, "f", "123456789012345678901::2::3::4"),
        (15, "f", "1::2::.5::4"), (16, "f", "1::2::3.::4"), (17, "f", "1::2::10::1223267470000"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, drop_file string, line string")
    parsed = parse_rating_lines(df)
    valid = {r.line_id: (r.userId, r.movieId, r.rating, r.timestamp) for r in parsed.valid.collect()}
    assert valid == {1: (1, 2, 4.5, 946684800), 2: (1, 2, 4.5, 946684800), 3: (3, 4, 5.0, 10),
                     17: (1, 2, 10.0, 1223267470000)}
    bad = {r.line_id for r in parsed.quarantine.collect()}
    assert bad == set(range(1, 18)) - set(valid)


def test_parse_catalog_lines(spark):
    # Made-up catalog update lines.
    lines = [
        (1, '﻿1::"Quoted" Tale: Part 2, The (1995)::B'), (2, "3::Été (1995)::C\r"), (3, "4::Short"),
        (4, "5::Four::A::"), (5, ""), (6, "m7::X (2000)::A"), (7, "8::Spaces (2001) ::A|B "),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    parsed = parse_catalog_lines(df)
    got = {r.line_id: (r.movieId, r.title, r.genres) for r in parsed.valid.collect()}
    assert got == {1: (1, '"Quoted" Tale: Part 2, The (1995)', "B"), 2: (3, "Été (1995)", "C"),
                   3: (4, "Short", None), 7: (8, "Spaces (2001) ", "A|B ")}
    assert {r.line_id for r in parsed.quarantine.collect()} == {4, 5, 6}


def test_no_python_udf_in_year_plan(spark):
    df = spark.createDataFrame([("A (1995)",)], "title string").select(release_year("title").alias("y"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert df.select(F.col("y")).first()[0] == 1995


def test_text_files_round_trip(spark, data_root, workdir):
    import os

    from ratingkit.sources.tables import read_catalog, read_ratings
    from ratingkit.sources.text import read_catalog_files, read_rating_files

    folder = os.path.join(data_root, "sf0.001")
    # Negative off-scale ratings are not valid feed records, so they stay out of the round trip.
    ratings = read_ratings(spark, folder).where("rating >= 0")
    line = F.concat_ws("::", "userId", "movieId", F.col("rating").cast("string"), "timestamp")
    ratings.select(line.alias("value")).coalesce(2).write.text(os.path.join(workdir, "ratings"))
    parsed = read_rating_files(spark, os.path.join(workdir, "ratings"))
    back = parsed.valid.select("userId", "movieId", "rating", "timestamp")
    assert parsed.quarantine.count() == 0
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0

    catalog = read_catalog(spark, folder).where("genres is not null")
    cat_line = F.concat_ws("::", F.col("movieId").cast("string"), "title", "genres")
    catalog.select(cat_line.alias("value")).coalesce(1).write.text(os.path.join(workdir, "catalog"))
    cat = read_catalog_files(spark, os.path.join(workdir, "catalog"))
    got = cat.valid.select("movieId", "title", "genres")
    assert got.exceptAll(catalog).count() == 0 and catalog.exceptAll(got).count() == 0
