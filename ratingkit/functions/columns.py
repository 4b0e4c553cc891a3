"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
behave the same whatever the session's ANSI mode or time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Days from 1970-01-01 to 9999-12-31, the last date that every reader of a table can hold.
LAST_DAY = 2_932_896

# An optionally signed run of ASCII digits: what a release year or an id may look like.
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: str | Column) -> Column:
    """Year read from the end of a title, as the models read it.

    Takes the last six characters (code points; fewer if shorter), deletes every '(' and
    ')', strips surrounding white space and parses an optionally signed base-10 integer.
    Anything else, or a null title, gives null. 'A (1995) ' gives 1995 and
    'X (2001-2003)' gives -2003; 'Odyssey 2001' and 'Room (12)' give null.
    """
    tail = F.regexp_replace(F.right(_col(title), F.lit(6)), r"[()]", "")
    tail = F.regexp_replace(tail, r"^\s+|\s+$", "")
    return F.when(tail.rlike(_SIGNED_INT), tail.try_cast("int")).cast("int")


def has_clean_year_suffix(title: str | Column) -> Column:
    """True when a title ends in '(' four ASCII digits ')' with nothing after it."""
    return _col(title).rlike(r"\([0-9]{4}\)\z")


def utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone. Null for values
    that no date stands for, such as timestamps in microseconds."""
    days = F.floor(_col(epoch_seconds).cast("double") / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def date_of_day(day: str | Column) -> Column:
    """The date of a number of days since 1970-01-01; null after 9999-12-31."""
    return F.when(_col(day) <= LAST_DAY, F.date_from_unix_date(_col(day).try_cast("int")))


def parse_bigint(text: str | Column) -> Column:
    """Plain decimal digits that fit a signed 64-bit integer, else null."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def parse_decimal_rating(text: str | Column) -> Column:
    """Digits with at most one '.' between digits, as a double; else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?\z"), t.try_cast("double"))


def split_tags(genres: str | Column) -> Column:
    """The pipe-separated pieces of a genre string, kept exactly as written.

    Empty pieces stay (so '' gives one empty tag and 'A||B' three tags).
    """
    return F.split(_col(genres), r"\|", -1)


def sample_key(seed: str, user: str | Column, movie: str | Column) -> Column:
    """Lower-case hex MD5 of 'seed:userId:movieId': the repeatable draw order of a row."""
    return F.md5(F.concat_ws(":", F.lit(seed), _col(user).cast("string"), _col(movie).cast("string")))


def error_metrics(actual: str | Column, predicted: str | Column, weight: str | Column | None = None) -> list[Column]:
    """Aggregates n_rows, n_unscored, rmse and mae of a prediction column.

    rmse and mae are null when any row is unscored or there are no rows. ``weight``
    counts a row several times (a compact table of identical rows).
    """
    w = F.lit(1) if weight is None else _col(weight)
    err = _col(actual) - _col(predicted)
    n = F.sum(w)
    unscored = F.sum(F.when(_col(predicted).isNull(), w).otherwise(0))
    ok = (unscored == 0) & (n > 0)
    rmse = F.when(ok, F.sqrt(F.sum(w * err * err) / n))
    mae = F.when(ok, F.sum(w * F.abs(err)) / n)
    return [
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(unscored, F.lit(0)).cast("bigint").alias("n_unscored"),
        rmse.alias("rmse"),
        mae.alias("mae"),
    ]
