"""Plain-SQL statements of what the rating jobs compute, for checking them in DuckDB.

They are written from the definitions, row by row, without the shortcuts the Spark jobs
take (compact tables, hash buckets, movie-level sums, one plan for all penalties), so a
match checks those shortcuts. Each statement runs over views named like the tables:
movie_ratings, movie_catalog, rating_lines, catalog_lines.
"""

from __future__ import annotations

# Release year from the last six characters of the title, brackets deleted.
_YEAR = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace(right({t}, 6), '[()]', '', 'g'), "
    "'^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(right({t}, 6), "
    "'[()]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
)


def release_year_sql(title: str) -> str:
    return _YEAR.format(t=title)


def utc_date_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"


ENRICHED_CTE = f"""
enriched AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, c.title, c.genres,
         {release_year_sql('c.title')} AS movieYear,
         {utc_date_sql('r.timestamp')} AS rating_date
  FROM movie_ratings r LEFT JOIN movie_catalog c ON r.movieId = c.movieId
  WHERE r.rating IS NOT NULL
)"""


def _stage_ctes(name: str, source: str, p: str, seed: str) -> str:
    """CTEs {name}_drawn and {name}_stage: quartile strata, exact draw, cold-start repair."""
    return f"""
{name}_q AS (
  SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS b FROM {source}
),
{name}_b AS (
  SELECT b, row_number() OVER (ORDER BY b) AS i, count(*) OVER () AS k FROM {name}_q
),
{name}_s AS (
  SELECT s.*,
         COALESCE((SELECT min(i) FROM {name}_b WHERE s.rating <= b AND i > 1),
                  (SELECT max(i) FROM {name}_b)) - 1 AS stratum
  FROM {source} s
),
{name}_r AS (
  SELECT *, greatest(stratum, 1) AS st,
         row_number() OVER (PARTITION BY greatest(stratum, 1)
                            ORDER BY md5('{seed}' || ':' || CAST(userId AS VARCHAR) || ':' || CAST(movieId AS VARCHAR)),
                                     timestamp, rating) AS rn,
         count(*) OVER (PARTITION BY greatest(stratum, 1)) AS n_st
  FROM {name}_s
),
{name}_drawn AS (
  SELECT userId, movieId, rating, timestamp, title, genres, movieYear, rating_date,
         rn <= CAST(ceil(CAST(n_st AS DECIMAL(38, 0)) * CAST('{p}' AS DECIMAL(20, 10))) AS BIGINT) AS drawn
  FROM {name}_r
),
{name}_stage AS (
  SELECT d.*,
         d.drawn AND d.userId IN (SELECT userId FROM {name}_drawn WHERE NOT drawn)
                 AND d.movieId IN (SELECT movieId FROM {name}_drawn WHERE NOT drawn) AS kept,
         CASE WHEN NOT d.drawn THEN NULL
              WHEN d.userId NOT IN (SELECT userId FROM {name}_drawn WHERE NOT drawn)
               AND d.movieId NOT IN (SELECT movieId FROM {name}_drawn WHERE NOT drawn) THEN 'both'
              WHEN d.userId NOT IN (SELECT userId FROM {name}_drawn WHERE NOT drawn) THEN 'user'
              WHEN d.movieId NOT IN (SELECT movieId FROM {name}_drawn WHERE NOT drawn) THEN 'movie'
         END AS reason
  FROM {name}_drawn d
)"""


SPLIT_CTES = (
    ENRICHED_CTE + ","
    + _stage_ctes("h", "enriched", "0.1", "holdout-1") + ","
    + """
dev_in AS (
  SELECT userId, movieId, rating, timestamp, title, genres, movieYear, rating_date FROM h_stage WHERE NOT kept
),"""
    + _stage_ctes("v", "dev_in", "0.2", "validation-1") + ","
    + """
labelled AS (
  SELECT userId, movieId, rating, timestamp, title, genres, movieYear, rating_date, 'holdout' AS split
  FROM h_stage WHERE kept
  UNION ALL
  SELECT userId, movieId, rating, timestamp, title, genres, movieYear, rating_date,
         CASE WHEN kept THEN 'validation' ELSE 'train' END AS split
  FROM v_stage
),
train AS (SELECT * FROM labelled WHERE split = 'train'),
validation AS (SELECT * FROM labelled WHERE split = 'validation'),
holdout AS (SELECT * FROM labelled WHERE split = 'holdout'),
dev AS (SELECT * FROM labelled WHERE split IN ('train', 'validation'))"""
)

ENRICH_RATINGS_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"

STRATIFIED_SPLIT_SQL = "WITH " + ENRICHED_CTE + "," + _stage_ctes("h", "enriched", "0.1", "holdout-1") + """
SELECT userId, movieId, rating, timestamp, drawn FROM h_drawn"""

COLD_START_REPAIR_SQL = "WITH " + ENRICHED_CTE + "," + _stage_ctes("h", "enriched", "0.1", "holdout-1") + """
SELECT userId, movieId, rating, timestamp, CASE WHEN kept THEN 'holdout' ELSE 'dev' END AS side FROM h_stage"""

MOVED_BACK_ROWS_SQL = "WITH " + ENRICHED_CTE + "," + _stage_ctes("h", "enriched", "0.1", "holdout-1") + """
SELECT userId, movieId, rating, timestamp, reason FROM h_stage WHERE drawn AND NOT kept"""

HOLDOUT_SPLIT_SQL = "WITH " + ENRICHED_CTE + "," + _stage_ctes("h", "enriched", "0.1", "holdout-1") + """
SELECT userId, movieId, rating, timestamp, title, genres, movieYear, rating_date,
       CASE WHEN kept THEN 'holdout' ELSE 'dev' END AS split FROM h_stage"""

THREE_WAY_SPLIT_SQL = "WITH " + SPLIT_CTES + "\nSELECT * FROM labelled"

STRATUM_BREAKS_SQL = "WITH " + ENRICHED_CTE + """,
q AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS b FROM enriched),
b AS (SELECT b, row_number() OVER (ORDER BY b) AS i, count(*) OVER () AS k FROM q),
iv AS (
  SELECT b1.i AS stratum, b1.b AS lower, b2.b AS upper FROM b b1 JOIN b b2 ON b2.i = b1.i + 1
  UNION ALL SELECT 1, b, b FROM b WHERE k = 1
)
SELECT iv.stratum, iv.lower, iv.upper,
       (SELECT count(*) FROM enriched e
        WHERE (e.rating > iv.lower OR (iv.stratum = 1 AND e.rating = iv.lower)) AND e.rating <= iv.upper) AS n_rows
FROM iv"""

# Sequential effects, row by row, on train: unregularized (lambda 0) and regularized.
def sequential_effect_ctes(rows: str, mu_sql: str, lam: str, prefix: str) -> str:
    return f"""
{prefix}_m AS (
  SELECT movieId, sum(rating - ({mu_sql})) / (count(*) + {lam}) AS b_m, count(*) AS n_rows FROM {rows} GROUP BY movieId
),
{prefix}_u AS (
  SELECT t.userId, sum(t.rating - ({mu_sql}) - m.b_m) / (count(*) + {lam}) AS b_u, count(*) AS n_rows
  FROM {rows} t LEFT JOIN {prefix}_m m ON t.movieId = m.movieId GROUP BY t.userId
),
{prefix}_g AS (
  SELECT t.genres, sum(t.rating - ({mu_sql}) - m.b_m - u.b_u) / (count(*) + {lam}) AS b_g, count(*) AS n_rows
  FROM {rows} t LEFT JOIN {prefix}_m m ON t.movieId = m.movieId LEFT JOIN {prefix}_u u ON t.userId = u.userId
  GROUP BY t.genres
),
{prefix}_y AS (
  SELECT t.movieYear, sum(t.rating - ({mu_sql}) - m.b_m - u.b_u - g.b_g) / (count(*) + {lam}) AS b_y, count(*) AS n_rows
  FROM {rows} t LEFT JOIN {prefix}_m m ON t.movieId = m.movieId LEFT JOIN {prefix}_u u ON t.userId = u.userId
  LEFT JOIN {prefix}_g g ON t.genres IS NOT DISTINCT FROM g.genres
  GROUP BY t.movieYear
)"""


MU_SQL = "SELECT avg(rating) FROM train"

GLOBAL_MEAN_SQL = "WITH " + SPLIT_CTES + "\nSELECT avg(rating) AS mu, count(*) AS n_rows FROM train"

_TRAIN_EFFECTS = "WITH " + SPLIT_CTES + "," + sequential_effect_ctes("train", MU_SQL, "0", "a")

ITEM_EFFECT_SQL = _TRAIN_EFFECTS + "\nSELECT movieId, b_m, n_rows FROM a_m"
USER_EFFECT_SQL = _TRAIN_EFFECTS + "\nSELECT userId, b_u, n_rows FROM a_u"
CATEGORY_EFFECT_SQL = _TRAIN_EFFECTS + "\nSELECT genres, b_g, n_rows FROM a_g"
YEAR_EFFECT_SQL = _TRAIN_EFFECTS + "\nSELECT movieYear, b_y, n_rows FROM a_y"


def _predicted(rows: str, prefix: str, mu_sql: str, n: int = 4) -> str:
    terms = ["m.b_m", "u.b_u", "g.b_g", "y.b_y"][:n]
    expr = " + ".join([f"({mu_sql})"] + terms)
    return f"""
SELECT t.*, {expr} AS prediction
FROM {rows} t
LEFT JOIN {prefix}_m m ON t.movieId = m.movieId
LEFT JOIN {prefix}_u u ON t.userId = u.userId
LEFT JOIN {prefix}_g g ON t.genres IS NOT DISTINCT FROM g.genres
LEFT JOIN {prefix}_y y ON t.movieYear IS NOT DISTINCT FROM y.movieYear"""


def _metrics(rows: str) -> str:
    return f"""
SELECT count(*) AS n_rows,
       CASE WHEN count(*) > 0 AND count(prediction) = count(*) THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse,
       CASE WHEN count(*) > 0 AND count(prediction) = count(*) THEN avg(abs(rating - prediction)) END AS mae
FROM {rows}"""


MODEL_LADDER_SQL = _TRAIN_EFFECTS + """,
p AS (
  SELECT t.rating,
         (""" + MU_SQL + """) AS p1,
         (""" + MU_SQL + """) + m.b_m AS p2,
         (""" + MU_SQL + """) + m.b_m + u.b_u AS p3,
         (""" + MU_SQL + """) + m.b_m + u.b_u + g.b_g AS p4,
         (""" + MU_SQL + """) + m.b_m + u.b_u + g.b_g + y.b_y AS p5
  FROM validation t
  LEFT JOIN a_m m ON t.movieId = m.movieId
  LEFT JOIN a_u u ON t.userId = u.userId
  LEFT JOIN a_g g ON t.genres IS NOT DISTINCT FROM g.genres
  LEFT JOIN a_y y ON t.movieYear IS NOT DISTINCT FROM y.movieYear
),
s AS (
  SELECT 1 AS step, 'rmse_basic_average_model' AS Regression_Model, rating, p1 AS prediction FROM p
  UNION ALL SELECT 2, 'b_m_model_rmse', rating, p2 FROM p
  UNION ALL SELECT 3, 'b_u_model_rmse', rating, p3 FROM p
  UNION ALL SELECT 4, 'b_g_model_rmse', rating, p4 FROM p
  UNION ALL SELECT 5, 'b_y_model_rmse', rating, p5 FROM p
)
SELECT step, Regression_Model,
       CASE WHEN count(prediction) = count(*) THEN sqrt(avg((rating - prediction) ^ 2)) END AS RMSE,
       CASE WHEN count(prediction) = count(*) THEN avg(abs(rating - prediction)) END AS MAE
FROM s GROUP BY step, Regression_Model"""

MEAN_BASELINE_SQL = "WITH " + SPLIT_CTES + """
SELECT (""" + MU_SQL + """) AS mu,
       sqrt(avg((rating - (""" + MU_SQL + """)) ^ 2)) AS rmse,
       avg(abs(rating - (""" + MU_SQL + """))) AS mae,
       count(*) AS n_scored
FROM validation"""


def _sweep_ctes() -> str:
    """All 41 fits, each penalty its own sequential fit, row by row."""
    return """
grid AS (SELECT k / 10.0 AS lam FROM range(10, 51) t(k)),
sm AS (
  SELECT g.lam, t.movieId, sum(t.rating - (""" + MU_SQL + """)) / (count(*) + g.lam) AS b_m
  FROM train t CROSS JOIN grid g GROUP BY g.lam, t.movieId
),
su AS (
  SELECT m.lam, t.userId, sum(t.rating - (""" + MU_SQL + """) - m.b_m) / (count(*) + m.lam) AS b_u
  FROM train t JOIN sm m ON t.movieId = m.movieId GROUP BY m.lam, t.userId
),
sg AS (
  SELECT m.lam, t.genres, sum(t.rating - (""" + MU_SQL + """) - m.b_m - u.b_u) / (count(*) + m.lam) AS b_g
  FROM train t JOIN sm m ON t.movieId = m.movieId JOIN su u ON t.userId = u.userId AND u.lam = m.lam
  GROUP BY m.lam, t.genres
),
sy AS (
  SELECT m.lam, t.movieYear, sum(t.rating - (""" + MU_SQL + """) - m.b_m - u.b_u - g.b_g) / (count(*) + m.lam) AS b_y
  FROM train t JOIN sm m ON t.movieId = m.movieId JOIN su u ON t.userId = u.userId AND u.lam = m.lam
  JOIN sg g ON t.genres IS NOT DISTINCT FROM g.genres AND g.lam = m.lam
  GROUP BY m.lam, t.movieYear
),
sweep AS (
  SELECT g.lam,
         CASE WHEN count(m.b_m + u.b_u + gg.b_g + y.b_y) = count(*)
              THEN sqrt(avg((t.rating - ((""" + MU_SQL + """) + m.b_m + u.b_u + gg.b_g + y.b_y)) ^ 2)) END AS rmse
  FROM validation t CROSS JOIN grid g
  LEFT JOIN sm m ON t.movieId = m.movieId AND m.lam = g.lam
  LEFT JOIN su u ON t.userId = u.userId AND u.lam = g.lam
  LEFT JOIN sg gg ON t.genres IS NOT DISTINCT FROM gg.genres AND gg.lam = g.lam
  LEFT JOIN sy y ON t.movieYear IS NOT DISTINCT FROM y.movieYear AND y.lam = g.lam
  GROUP BY g.lam
),
best AS (
  SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1
)"""


LAMBDA_SWEEP_SQL = "WITH " + SPLIT_CTES + "," + _sweep_ctes() + "\nSELECT lam, rmse FROM sweep"
BEST_LAMBDA_SQL = "WITH " + SPLIT_CTES + "," + _sweep_ctes() + "\nSELECT lam, rmse FROM best"

_BEST = "(SELECT lam FROM best)"

# The published refit: dev rows, train mean, residuals from the frozen unregularized train effects.
_FINAL_CTES = (
    "WITH " + SPLIT_CTES + "," + sequential_effect_ctes("train", MU_SQL, "0", "a") + "," + _sweep_ctes() + """,
f_m AS (SELECT movieId, sum(rating - (""" + MU_SQL + """)) / (count(*) + """ + _BEST + """) AS b_m, count(*) AS n_rows
        FROM dev GROUP BY movieId),
f_u AS (SELECT t.userId, sum(t.rating - (""" + MU_SQL + """) - m.b_m) / (count(*) + """ + _BEST + """) AS b_u, count(*) AS n_rows
        FROM dev t LEFT JOIN a_m m ON t.movieId = m.movieId GROUP BY t.userId),
f_g AS (SELECT t.genres, sum(t.rating - (""" + MU_SQL + """) - m.b_m - u.b_u) / (count(*) + """ + _BEST + """) AS b_g,
               count(*) AS n_rows
        FROM dev t LEFT JOIN a_m m ON t.movieId = m.movieId LEFT JOIN a_u u ON t.userId = u.userId GROUP BY t.genres),
f_y AS (SELECT t.movieYear, sum(t.rating - (""" + MU_SQL + """) - m.b_m - u.b_u - g.b_g) / (count(*) + """ + _BEST + """) AS b_y,
               count(*) AS n_rows
        FROM dev t LEFT JOIN a_m m ON t.movieId = m.movieId LEFT JOIN a_u u ON t.userId = u.userId
        LEFT JOIN a_g g ON t.genres IS NOT DISTINCT FROM g.genres GROUP BY t.movieYear),
final_pred AS (""" + _predicted("holdout", "f", MU_SQL) + """)"""
)

FINAL_REFIT_SQL = _FINAL_CTES + """
SELECT 'movie' AS effect, CAST(movieId AS VARCHAR) AS key, b_m AS value, n_rows FROM f_m
UNION ALL SELECT 'user', CAST(userId AS VARCHAR), b_u, n_rows FROM f_u
UNION ALL SELECT 'genres', genres, b_g, n_rows FROM f_g
UNION ALL SELECT 'year', CAST(movieYear AS VARCHAR), b_y, n_rows FROM f_y"""

HOLDOUT_SCORE_SQL = _FINAL_CTES + _metrics("final_pred")

HOLDOUT_PREDICTIONS_SQL = _FINAL_CTES + """
SELECT userId, movieId, timestamp, rating, genres, movieYear, prediction, prediction - rating AS error FROM final_pred"""


_CATALOG_YEAR = "SELECT movieId, title, " + release_year_sql("title") + " AS movieYear FROM movie_catalog"

EXTRACT_RELEASE_YEAR_SQL = _CATALOG_YEAR

TITLE_YEAR_ANOMALIES_SQL = (
    "SELECT movieId, title, " + release_year_sql("title") + " AS movieYear FROM movie_catalog "
    "WHERE NOT regexp_matches(title, '\\([0-9]{4}\\)$')"
)

MOVIE_GENRE_TAGS_SQL = """
SELECT movieId, CAST(coalesce(p, 1) AS INTEGER) AS position, tag
FROM (
  SELECT movieId, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS tag,
         unnest(CASE WHEN genres IS NULL THEN [1] ELSE range(1, len(string_split(genres, '|')) + 1) END) AS p
  FROM movie_catalog
)"""

GENRE_ORDER_VARIANTS_SQL = """
WITH s AS (
  SELECT genres, array_to_string(list_sort(list_distinct(string_split(genres, '|'))), '|') AS tag_set
  FROM movie_catalog WHERE genres IS NOT NULL
)
SELECT tag_set, count(DISTINCT genres) AS n_variants, count(*) AS n_movies, list_sort(list(DISTINCT genres)) AS variants
FROM s GROUP BY tag_set HAVING count(DISTINCT genres) >= 2"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n_rows, count(rating) AS n_rated, count(DISTINCT userId) AS n_users,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM movie_ratings WHERE movieId NOT IN (SELECT movieId FROM movie_catalog) GROUP BY movieId"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp,
       count(*) AS n_versions
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY userId, movieId"""

RATING_QUALITY_REPORT_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, rating, timestamp FROM movie_ratings)) AS exact_repeat_rows,
       (SELECT count(*) FROM (SELECT userId, movieId FROM movie_ratings GROUP BY 1, 2 HAVING count(*) > 1)) AS repeated_pairs,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale_rows,
       count(*) FILTER (WHERE movieId NOT IN (SELECT movieId FROM movie_catalog)) AS orphan_rows
FROM movie_ratings"""

USER_ACTIVITY_PROFILE_SQL = f"""
SELECT userId, count(*) AS n_rows, count(DISTINCT movieId) AS n_movies, avg(rating) AS mean_rating,
       {utc_date_sql('min(timestamp)')} AS first_date, {utc_date_sql('max(timestamp)')} AS last_date,
       count(DISTINCT {utc_date_sql('timestamp')}) AS active_days
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY userId"""

MOVIE_POPULARITY_PROFILE_SQL = "WITH " + ENRICHED_CTE + """
SELECT movieId, any_value(title) AS title, any_value(genres) AS genres, any_value(movieYear) AS movieYear,
       count(*) AS n_rows, count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, count(*) / (SELECT count(*) FROM enriched) AS share
FROM enriched GROUP BY movieId"""

_DEV = "WITH " + SPLIT_CTES

ITEM_MEANS_SQL = _DEV + "\nSELECT movieId, count(*) AS n_rows, avg(rating) AS mean_rating FROM dev GROUP BY movieId"
USER_MEANS_SQL = _DEV + "\nSELECT userId, count(*) AS n_rows, avg(rating) AS mean_rating FROM dev GROUP BY userId"
RELEASE_YEAR_MEANS_SQL = _DEV + "\nSELECT movieYear, count(*) AS n_rows, avg(rating) AS mean_rating FROM dev GROUP BY movieYear"
DAILY_MEANS_SQL = _DEV + "\nSELECT rating_date, count(*) AS n_rows, avg(rating) AS mean_rating FROM dev GROUP BY rating_date"

_DEV_TAGS = _DEV + """,
dev_tags AS (
  SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS tag, rating, movieYear
  FROM dev
)"""

TAG_STATS_SQL = _DEV_TAGS + """
SELECT tag, count(*) AS count, avg(rating) AS avg_rating,
       CAST(row_number() OVER (ORDER BY tag ASC NULLS LAST) AS INTEGER) AS position
FROM dev_tags GROUP BY tag"""

GENRE_YEAR_MEANS_SQL = _DEV_TAGS + """
SELECT tag, movieYear, count(*) AS n_rows, avg(rating) AS mean_rating FROM dev_tags GROUP BY tag, movieYear"""


def category_error_bars_sql(min_count: int = 50000) -> str:
    return _DEV + f"""
SELECT genres, n, avg, se, avg - 2 * se AS lower, avg + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY avg, genres ASC NULLS LAST) AS INTEGER) AS position
FROM (
  SELECT genres, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se
  FROM dev GROUP BY genres HAVING count(*) >= {min_count}
)"""


CATEGORY_ERROR_BARS_SQL = category_error_bars_sql()

RATING_HISTOGRAM_SQL = _DEV + """,
b AS (SELECT CAST(ceil(rating / 0.25 - 0.5) AS INTEGER) AS bin FROM dev),
span AS (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM b)
SELECT span.bin, span.bin * 0.25 AS center, (SELECT count(*) FROM b WHERE b.bin = span.bin) AS count FROM span"""

SPLIT_SUMMARY_SQL = _DEV + """
SELECT split, count(*) AS n_rows, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
       avg(rating) AS mean_rating, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM labelled GROUP BY split"""

# Raw text feeds: a line after one leading byte-order mark and one trailing carriage return.
_CLEAN = "regexp_replace(regexp_replace(line, '^﻿', ''), '\\r$', '')"

_RATING_LINES_CTE = f"""
rl AS (SELECT line_id, drop_file, line, string_split({_CLEAN}, '::') AS f FROM rating_lines),
rv AS (
  SELECT line_id, drop_file,
         CAST(f[1] AS BIGINT) AS userId, CAST(f[2] AS BIGINT) AS movieId,
         CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS timestamp
  FROM rl
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
    AND regexp_full_match(f[3], '[0-9]+(\\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)"""

LOAD_RATINGS_TEXT_SQL = "WITH " + _RATING_LINES_CTE + "\nSELECT * FROM rv"

_CATALOG_LINES_CTE = f"""
cl AS (SELECT line_id, line, string_split({_CLEAN}, '::') AS f FROM catalog_lines),
cv AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS movieId, f[2] AS title, CASE WHEN len(f) = 3 THEN f[3] END AS genres
  FROM cl
  WHERE len(f) IN (2, 3) AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)"""

LOAD_CATALOG_TEXT_SQL = "WITH " + _CATALOG_LINES_CTE + "\nSELECT * FROM cv"

APPLY_CATALOG_UPDATE_SQL = "WITH " + _CATALOG_LINES_CTE + """,
latest AS (SELECT movieId, arg_max(title, line_id) AS title, arg_max(genres, line_id) AS genres FROM cv GROUP BY movieId),
up AS (SELECT cv.movieId, cv.title, cv.genres FROM cv JOIN (SELECT movieId, max(line_id) AS m FROM cv GROUP BY movieId) x
       ON cv.movieId = x.movieId AND cv.line_id = x.m)
SELECT movieId, title, genres, 'update' AS source FROM up
UNION ALL
SELECT movieId, title, genres, 'catalog' FROM movie_catalog WHERE movieId NOT IN (SELECT movieId FROM up)"""

MERGE_RATING_DROPS_SQL = "WITH " + _RATING_LINES_CTE + """
SELECT userId, movieId, rating, timestamp, 'history' AS origin FROM movie_ratings
UNION ALL
SELECT userId, movieId, rating, timestamp, 'feed' FROM (
  SELECT DISTINCT userId, movieId, rating, timestamp FROM rv
  EXCEPT
  SELECT userId, movieId, rating, timestamp FROM movie_ratings
)"""

STREAM_INGEST_RATING_DROPS_SQL = "WITH " + _RATING_LINES_CTE + """
SELECT min(line_id) AS line_id, arg_min(drop_file, line_id) AS drop_file, userId, movieId, rating, timestamp
FROM rv GROUP BY userId, movieId, rating, timestamp"""

_KEPT = "WITH " + _RATING_LINES_CTE + """,
kept AS (
  SELECT min(line_id) AS line_id, arg_min(drop_file, line_id) AS drop_file, userId, movieId, rating, timestamp,
         CAST(floor(timestamp / 86400) AS BIGINT) AS rating_day
  FROM rv GROUP BY userId, movieId, rating, timestamp
),
late AS (
  SELECT *, (date_diff('day', DATE '1970-01-01', strptime(regexp_extract(drop_file, '([0-9]{8})', 1), '%Y%m%d')::DATE)
             - rating_day) AS late_days
  FROM kept
)"""

STREAM_DAILY_MEANS_SQL = _KEPT + """
SELECT rating_day, CASE WHEN rating_day <= 2932896 THEN DATE '1970-01-01' + CAST(rating_day AS INTEGER) END AS rating_date,
       count(*) AS n_rows, avg(rating) AS mean_rating
FROM late WHERE late_days <= 7 GROUP BY rating_day"""

STREAM_LATE_LINE_AUDIT_SQL = _KEPT + """,
files AS (SELECT drop_file, count(*) AS n_lines FROM rating_lines GROUP BY drop_file),
valid AS (SELECT drop_file, count(*) AS n_valid FROM rv GROUP BY drop_file),
k AS (SELECT drop_file, count(*) AS n_kept, count(*) FILTER (WHERE late_days > 1) AS n_late,
             max(late_days) AS max_late_days FROM late GROUP BY drop_file)
SELECT files.drop_file, n_lines, coalesce(n_valid, 0) AS n_valid, coalesce(n_valid, 0) - coalesce(n_kept, 0) AS n_resent,
       coalesce(n_late, 0) AS n_late, CAST(max_late_days AS INTEGER) AS max_late_days
FROM files LEFT JOIN valid ON files.drop_file = valid.drop_file LEFT JOIN k ON files.drop_file = k.drop_file"""

STREAM_MOVIE_RUNNING_STATS_SQL = """
SELECT movieId, count(*) AS n_rows, sum(rating) AS sum_rating, avg(rating) AS mean_rating, max(timestamp) AS last_ts
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movieId"""

# Query name -> statement, for every job whose result plain SQL can state.
# Every pair of movies over the users who rated both.
SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT userId, movieId, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS k
    FROM movie_ratings WHERE rating IS NOT NULL) WHERE k = 1
),
c AS (SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS d FROM latest),
norm AS (SELECT movieId, sqrt(sum(d * d)) AS n FROM c GROUP BY movieId),
pairs AS (
  SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS n_common, sum(a.d * b.d) AS c
  FROM c a JOIN c b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY 1, 2
),
s AS (
  SELECT pairs.*, pairs.c / (x.n * y.n) * n_common / (n_common + 3.0) AS similarity
  FROM pairs JOIN norm x ON x.movieId = pairs.movieId JOIN norm y ON y.movieId = similar_movieId WHERE x.n > 0 AND y.n > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY round(similarity, 9) DESC, similar_movieId) AS rank
  FROM s WHERE round(similarity, 9) > 0
)
SELECT movieId, rank, similar_movieId, similarity, n_common FROM ranked WHERE rank <= 10"""

# One model per test year, each on its own copy of all earlier rows.
YEARLY_BACKTEST_SQL = "WITH " + ENRICHED_CTE + """,
r AS (SELECT *, year(rating_date) AS y FROM enriched),
years AS (SELECT DISTINCT y FROM r WHERE y > (SELECT min(y) FROM r)),
t AS (SELECT years.y AS model, r.* FROM years JOIN r ON r.y < years.y),
mu AS (SELECT model, avg(rating) AS mu, count(*) AS n_train FROM t GROUP BY model),
t0 AS (SELECT t.*, t.rating - mu AS e FROM t JOIN mu USING (model)),
m AS (SELECT model, movieId, sum(e) / (count(*) + 3.0) AS b_m FROM t0 GROUP BY ALL),
t1 AS (SELECT t0.* REPLACE (e - b_m AS e) FROM t0 JOIN m USING (model, movieId)),
u AS (SELECT model, userId, sum(e) / (count(*) + 3.0) AS b_u FROM t1 GROUP BY ALL),
t2 AS (SELECT t1.* REPLACE (e - b_u AS e) FROM t1 JOIN u USING (model, userId)),
g AS (SELECT model, genres, sum(e) / (count(*) + 3.0) AS b_g FROM t2 GROUP BY ALL),
t3 AS (SELECT t2.* REPLACE (e - b_g AS e) FROM t2 JOIN g ON g.model = t2.model AND g.genres IS NOT DISTINCT FROM t2.genres),
yr AS (SELECT model, movieYear, sum(e) / (count(*) + 3.0) AS b_y FROM t3 GROUP BY ALL),
p AS (
  SELECT r.y, n_train, r.rating - mu AS e0, r.rating - mu - b_m - b_u - b_g - b_y AS e
  FROM r JOIN mu ON mu.model = r.y
  LEFT JOIN m ON m.model = r.y AND m.movieId = r.movieId LEFT JOIN u ON u.model = r.y AND u.userId = r.userId
  LEFT JOIN g ON g.model = r.y AND g.genres IS NOT DISTINCT FROM r.genres
  LEFT JOIN yr ON yr.model = r.y AND yr.movieYear IS NOT DISTINCT FROM r.movieYear
)
SELECT y AS year, n_train, count(*) AS n_test, count(e) AS n_scored, sqrt(avg(e * e)) AS rmse,
       sqrt(avg(e0 * e0) FILTER (WHERE e IS NOT NULL)) AS mean_rmse
FROM p GROUP BY y, n_train"""

# Every user with every candidate movie that the user has not rated in dev.
_LISTS = _FINAL_CTES + """,
movies AS (
  SELECT f_m.movieId, b_m + b_g + b_y AS part FROM f_m
  LEFT JOIN (SELECT movieId, genres, """ + release_year_sql("title") + """ AS movieYear FROM movie_catalog) c ON c.movieId = f_m.movieId
  JOIN f_g ON f_g.genres IS NOT DISTINCT FROM c.genres JOIN f_y ON f_y.movieYear IS NOT DISTINCT FROM c.movieYear
),
rated AS (SELECT DISTINCT userId, movieId FROM dev),
volume AS (SELECT movieId, count(*) AS n FROM dev GROUP BY movieId),
open AS (
  SELECT f_u.userId, movies.movieId, (""" + MU_SQL + """) + b_u + part AS score, part, n
  FROM f_u, movies JOIN volume ON volume.movieId = movies.movieId
  WHERE NOT EXISTS (SELECT 1 FROM rated WHERE rated.userId = f_u.userId AND rated.movieId = movies.movieId)
),
lists AS (
  SELECT 'model' AS list, userId, movieId, score, row_number() OVER (PARTITION BY userId ORDER BY part DESC, movieId) AS rank FROM open
  UNION ALL
  SELECT 'popular', userId, movieId, score, row_number() OVER (PARTITION BY userId ORDER BY n DESC, movieId) FROM open
)"""

TOP_K_RECOMMENDATIONS_SQL = _LISTS + "\nSELECT userId, rank, movieId, score FROM lists WHERE list = 'model' AND rank <= 10"

RECOMMENDATION_QUALITY_SQL = _LISTS + """,
liked AS (
  SELECT DISTINCT userId, movieId FROM holdout h WHERE rating >= 4
  AND NOT EXISTS (SELECT 1 FROM rated WHERE rated.userId = h.userId AND rated.movieId = h.movieId)
),
wanted AS (SELECT userId, count(*) AS n FROM liked GROUP BY userId),
lengths AS (SELECT list, k, userId, n FROM (SELECT DISTINCT list FROM lists), (SELECT unnest(range(1, 11)) AS k), wanted),
found AS (
  SELECT lengths.list, k, lengths.userId, lengths.n, count(liked.movieId) AS hits
  FROM lengths LEFT JOIN lists ON lists.list = lengths.list AND lists.userId = lengths.userId AND rank <= k
  LEFT JOIN liked ON liked.userId = lists.userId AND liked.movieId = lists.movieId GROUP BY ALL
)
SELECT list, CAST(k AS INTEGER) AS k, count(*) AS n_users, sum(hits) AS hits, sum(hits) / (k * count(*)) AS precision, avg(hits / n) AS recall
FROM found GROUP BY list, k"""


def _scored_new(rows: str, catalog: str) -> str:
    return """
SELECT n.*, (""" + MU_SQL + f""") + b_m + b_u + b_g + b_y AS prediction FROM {rows} n
LEFT JOIN (SELECT movieId, genres, """ + release_year_sql("title") + f""" AS movieYear FROM {catalog}) c ON c.movieId = n.movieId
LEFT JOIN f_m ON f_m.movieId = n.movieId LEFT JOIN f_u ON f_u.userId = n.userId
LEFT JOIN f_g ON f_g.genres IS NOT DISTINCT FROM c.genres LEFT JOIN f_y ON f_y.movieYear IS NOT DISTINCT FROM c.movieYear"""


SCORE_NEW_RATINGS_SQL = _FINAL_CTES + "," + _RATING_LINES_CTE + ", p AS (" + _scored_new("rv", "movie_catalog") + """)
SELECT line_id, userId, movieId, rating, prediction, rating - prediction AS error FROM p"""

DAILY_FEED_RUN_SQL = _FINAL_CTES + "," + _RATING_LINES_CTE + ", catalog_now AS (" + APPLY_CATALOG_UPDATE_SQL + """),
first AS (
  SELECT min(line_id) AS line_id, arg_min(drop_file, line_id) AS drop_file, userId, movieId, rating, timestamp FROM rv
  GROUP BY userId, movieId, rating, timestamp
),
added AS (SELECT * FROM first WHERE (userId, movieId, rating, timestamp) NOT IN
          (SELECT (userId, movieId, rating, timestamp) FROM movie_ratings WHERE rating IS NOT NULL)),
p AS (""" + _scored_new("added", "catalog_now") + """),
a AS (SELECT drop_file, count(*) AS n, count(prediction) AS scored, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM p GROUP BY drop_file),
v AS (SELECT drop_file, count(*) AS n FROM rv GROUP BY drop_file),
l AS (SELECT drop_file, count(*) AS n FROM rating_lines GROUP BY drop_file)
SELECT l.drop_file, l.n AS n_lines, l.n - coalesce(v.n, 0) AS n_invalid, coalesce(v.n, 0) - coalesce(a.n, 0) AS n_repeated,
       coalesce(a.n, 0) AS n_added, coalesce(scored, 0) AS n_scored, rmse
FROM l LEFT JOIN v ON v.drop_file = l.drop_file LEFT JOIN a ON a.drop_file = l.drop_file"""

# The tuned model's predictions of the validation rows.
_TUNED = "WITH " + SPLIT_CTES + "," + _sweep_ctes() + "," + sequential_effect_ctes("train", MU_SQL, _BEST, "t") + """,
p AS (""" + _predicted("validation", "t", MU_SQL) + """)"""
_ERRORS = "sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(abs(rating - prediction)) AS mae"

PER_USER_ERROR_SQL = _TUNED + f""",
n AS (SELECT userId, count(*) AS n_train FROM train GROUP BY userId)
SELECT p.userId, count(*) AS n_validation, coalesce(any_value(n_train), 0) AS n_train, {_ERRORS} FROM p LEFT JOIN n ON n.userId = p.userId GROUP BY p.userId"""
PER_MOVIE_ERROR_SQL = _TUNED + f""",
n AS (SELECT movieId, count(*) AS n_train FROM train GROUP BY movieId)
SELECT p.movieId, any_value(title) AS title, count(*) AS n_validation, coalesce(any_value(n_train), 0) AS n_train, {_ERRORS}
FROM p LEFT JOIN n ON n.movieId = p.movieId GROUP BY p.movieId"""
PER_GENRE_ERROR_SQL = _TUNED + f"""
SELECT tag, count(*) AS n_rows, {_ERRORS}
FROM (SELECT p.*, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM p) GROUP BY tag"""
RESIDUAL_DAILY_MEANS_SQL = _TUNED + """
SELECT rating_date, count(*) AS n_rows, avg(rating - prediction) AS mean_residual FROM p GROUP BY rating_date"""

# Every row with all earlier rows of its user, movie, genres and year.
RATING_HISTORY_FEATURES_SQL = "WITH " + ENRICHED_CTE + """
SELECT userId, movieId, rating, timestamp,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean, count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean,
       count(*) OVER g AS genres_n, avg(rating) OVER g AS genres_mean, count(*) OVER y AS year_n, avg(rating) OVER y AS year_mean
FROM enriched
WINDOW u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       g AS (PARTITION BY genres ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       y AS (PARTITION BY movieYear ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

USER_GENRE_PREFERENCES_SQL = _FINAL_CTES + """,
p AS (""" + _predicted("dev", "f", MU_SQL) + """),
tagged AS (SELECT userId, rating - prediction AS e, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM p),
liked AS (SELECT userId, tag, count(*) AS n_rows, sum(e) / (count(*) + """ + _BEST + """) AS preference FROM tagged GROUP BY userId, tag)
SELECT *, row_number() OVER (PARTITION BY userId ORDER BY round(preference, 9) DESC, tag ASC NULLS LAST) AS rank FROM liked"""

MERGE_DUPLICATE_MOVIES_SQL = """
WITH c AS (SELECT *, trim(title, ' ') AS t FROM movie_catalog),
y AS (SELECT *, """ + release_year_sql("t") + """ IS NOT NULL AS dated FROM c),
k AS (SELECT y.*, (SELECT min(o.movieId) FROM y o WHERE o.movieId = y.movieId OR (o.t = y.t AND y.dated)) AS kept FROM y),
ids AS (SELECT kept, list_sort(list(movieId)) AS merged_ids FROM k GROUP BY kept)
SELECT c.movieId, title, genres, merged_ids,
       (SELECT count(*) FROM movie_ratings r JOIN k ON k.movieId = r.movieId WHERE k.kept = c.movieId) AS n_rows
FROM ids JOIN movie_catalog c ON c.movieId = ids.kept"""

ORACLES = {
    "rating_history_features": RATING_HISTORY_FEATURES_SQL,
    "user_genre_preferences": USER_GENRE_PREFERENCES_SQL,
    "merge_duplicate_movies": MERGE_DUPLICATE_MOVIES_SQL,
    "enrich_ratings": ENRICH_RATINGS_SQL,
    "stratum_breaks": STRATUM_BREAKS_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "cold_start_repair": COLD_START_REPAIR_SQL,
    "moved_back_rows": MOVED_BACK_ROWS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "three_way_split": THREE_WAY_SPLIT_SQL,
    "global_mean": GLOBAL_MEAN_SQL,
    "mean_baseline": MEAN_BASELINE_SQL,
    "item_effect": ITEM_EFFECT_SQL,
    "user_effect": USER_EFFECT_SQL,
    "category_effect": CATEGORY_EFFECT_SQL,
    "year_effect": YEAR_EFFECT_SQL,
    "model_ladder": MODEL_LADDER_SQL,
    "lambda_sweep": LAMBDA_SWEEP_SQL,
    "best_lambda": BEST_LAMBDA_SQL,
    "final_refit": FINAL_REFIT_SQL,
    "holdout_score": HOLDOUT_SCORE_SQL,
    "holdout_predictions": HOLDOUT_PREDICTIONS_SQL,
    "extract_release_year": EXTRACT_RELEASE_YEAR_SQL,
    "title_year_anomalies": TITLE_YEAR_ANOMALIES_SQL,
    "movie_genre_tags": MOVIE_GENRE_TAGS_SQL,
    "genre_order_variants": GENRE_ORDER_VARIANTS_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "latest_rating_per_pair": LATEST_RATING_PER_PAIR_SQL,
    "rating_quality_report": RATING_QUALITY_REPORT_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "movie_popularity_profile": MOVIE_POPULARITY_PROFILE_SQL,
    "item_means": ITEM_MEANS_SQL,
    "user_means": USER_MEANS_SQL,
    "release_year_means": RELEASE_YEAR_MEANS_SQL,
    "daily_means": DAILY_MEANS_SQL,
    "tag_stats": TAG_STATS_SQL,
    "genre_year_means": GENRE_YEAR_MEANS_SQL,
    "category_error_bars": CATEGORY_ERROR_BARS_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "load_ratings_text": LOAD_RATINGS_TEXT_SQL,
    "load_catalog_text": LOAD_CATALOG_TEXT_SQL,
    "apply_catalog_update": APPLY_CATALOG_UPDATE_SQL,
    "merge_rating_drops": MERGE_RATING_DROPS_SQL,
    "stream_ingest_rating_drops": STREAM_INGEST_RATING_DROPS_SQL,
    "stream_late_line_audit": STREAM_LATE_LINE_AUDIT_SQL,
    "stream_movie_running_stats": STREAM_MOVIE_RUNNING_STATS_SQL,
    "similar_movies": SIMILAR_MOVIES_SQL,
    "yearly_backtest": YEARLY_BACKTEST_SQL,
    "top_k_recommendations": TOP_K_RECOMMENDATIONS_SQL,
    "recommendation_quality": RECOMMENDATION_QUALITY_SQL,
    "score_new_ratings": SCORE_NEW_RATINGS_SQL,
    "daily_feed_run": DAILY_FEED_RUN_SQL,
    "per_user_error": PER_USER_ERROR_SQL,
    "per_movie_error": PER_MOVIE_ERROR_SQL,
    "per_genre_error": PER_GENRE_ERROR_SQL,
    "residual_daily_means": RESIDUAL_DAILY_MEANS_SQL,
}
