"""The additive rating model: mean plus movie, user, genre-combination and year effects.

For the k-th key in the order movie, user, genres, year, an effect is

    b_k[v] = sum over rows with key_k = v of (rating - mu - b_1 - ... - b_(k-1)) / (n_v + lam)

fitted in one pass in that fixed order; lam = 0 gives plain means. Inputs are compact
tables (identical rows with a ``copies`` count), so every sum is weighted by copies.

Genres and release year are attributes of the movie, so after the user effect every
remaining sum can be formed on a movie-level table: the fit costs three scans of the
training rows however many effects follow. Effects for many penalties are fitted in
the same three scans by carrying one value column per penalty (``v0``, ``v1``, ...).

Rows may come without genres and release year. ``movies`` then gives them by movieId, and
they are looked up after the sums per movie or the join with users, so rows are shuffled
without text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.joins import broadcast_if_within, maybe_broadcast, null_safe_join

# (effect name, key column, conventional value name), in fitting order.
EFFECTS = (
    ("movie", "movieId", "b_m"),
    ("user", "userId", "b_u"),
    ("genres", "genres", "b_g"),
    ("year", "movieYear", "b_y"),
)
MOVIE_LEVEL = ["movieId", "genres", "movieYear"]


def vcols(n: int) -> list[str]:
    return [f"v{i}" for i in range(n)]


@dataclass
class EffectModel:
    """mu and up to four effect tables, each (key, v0..v{L-1}, n_rows), one column per lam."""

    mu: float
    lams: tuple[float, ...]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.lams)

    def effect_names(self) -> list[str]:
        return [name for name, _, _ in EFFECTS if name in self.tables]


def weighted_mean(df: DataFrame, column: str = "rating", copies: str = "copies") -> tuple[float | None, int]:
    """Mean of a column over a compact table, and its row count."""
    row = df.agg(F.sum(F.col(copies) * F.col(column)).alias("s"), F.sum(copies).alias("n")).first()
    n = int(row["n"] or 0)
    return (row["s"] / n if n else None), n


def _shrunk(total: Column, n: Column, lam: float) -> Column:
    return total / (n + F.lit(float(lam)))


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def _level_keys(movies: DataFrame | None) -> list[str]:
    return MOVIE_LEVEL if movies is None else ["movieId"]


def with_movies(df: DataFrame, movies: DataFrame | None) -> DataFrame:
    """``df`` with genres and movieYear, if ``movies`` holds them."""
    return df if movies is None else df.join(movies.select(*MOVIE_LEVEL), "movieId", "left")


def fit_sequential(train: DataFrame, mu: float, lams: list[float] | tuple[float, ...], n_effects: int = 4,
                   copies: str = "copies", user_rows: int | None = None, persist=_keep,
                   movies: DataFrame | None = None) -> EffectModel:
    """Fits the first ``n_effects`` effects on ``train`` for every penalty in ``lams``.

    Scan 1 groups by movie; scan 2 joins the movie effects and groups by user; scan 3
    joins the user effects and groups by movie again. Genre and year effects then come
    from the movie-level table alone. ``persist(name, df)`` may write an intermediate
    table and return it read back, which cuts the lineage between scans.
    """
    lams = tuple(float(x) for x in lams)
    L = len(lams)
    v = vcols(L)
    c = F.col(copies)
    resid0 = c * (F.col("rating") - F.lit(mu))
    model = EffectModel(mu, lams)

    movie = train.groupBy("movieId").agg(F.sum(c).alias("n_rows"), F.sum(resid0).alias("_s"))
    movie = movie.select("movieId", *[_shrunk(F.col("_s"), F.col("n_rows"), lam).alias(v[i]) for i, lam in enumerate(lams)], "n_rows")
    movie = persist(movie, "movie")
    model.tables["movie"] = movie
    if n_effects == 1:
        return model

    m = movie.select("movieId", *[F.col(x).alias(f"m_{x}") for x in v])
    with_m = train.join(broadcast_if_within(m), "movieId", "left")
    user = with_m.groupBy("userId").agg(
        F.sum(c).alias("n_rows"),
        *[F.sum(c * (F.col("rating") - F.lit(mu) - F.col(f"m_{x}"))).alias(f"_s{i}") for i, x in enumerate(v)],
    )
    user = user.select("userId", *[_shrunk(F.col(f"_s{i}"), F.col("n_rows"), lam).alias(v[i]) for i, lam in enumerate(lams)], "n_rows")
    user = persist(user, "user")
    model.tables["user"] = user
    if n_effects == 2:
        return model

    u = user.select("userId", *[F.col(x).alias(f"u_{x}") for x in v])
    u = maybe_broadcast(u, user_rows)
    with_u = train.join(u, "userId", "left")
    level = with_u.groupBy(*_level_keys(movies)).agg(
        F.sum(c).alias("n"), F.sum(resid0).alias("s"),
        *[F.sum(c * F.col(f"u_{x}")).alias(f"U{i}") for i, x in enumerate(v)],
    )
    level = with_movies(level, movies).join(m, "movieId", "left")
    # Residual sums after movie and user effects, per movie-level group.
    level = level.select(
        *MOVIE_LEVEL, "n",
        *[(F.col("s") - F.col("n") * F.col(f"m_{x}") - F.col(f"U{i}")).alias(f"R{i}") for i, x in enumerate(v)],
    )
    level = persist(level, "movie_residuals")
    genres = level.groupBy("genres").agg(F.sum("n").alias("n_rows"), *[F.sum(f"R{i}").alias(f"_s{i}") for i in range(L)])
    genres = genres.select("genres", *[_shrunk(F.col(f"_s{i}"), F.col("n_rows"), lam).alias(v[i]) for i, lam in enumerate(lams)], "n_rows")
    genres = persist(genres, "genres")
    model.tables["genres"] = genres
    if n_effects == 3:
        return model

    g = genres.select("genres", *[F.col(x).alias(f"g_{x}") for x in v])
    lv = null_safe_join(level, broadcast_if_within(g), ["genres"], "left")
    year = lv.groupBy("movieYear").agg(
        F.sum("n").alias("n_rows"),
        *[F.sum(F.col(f"R{i}") - F.col("n") * F.col(f"g_{x}")).alias(f"_s{i}") for i, x in enumerate(v)],
    )
    year = year.select("movieYear", *[_shrunk(F.col(f"_s{i}"), F.col("n_rows"), lam).alias(v[i]) for i, lam in enumerate(lams)], "n_rows")
    model.tables["year"] = persist(year, "year")
    return model


def fit_frozen(dev: DataFrame, mu: float, frozen: EffectModel, lam: float, copies: str = "copies",
               user_rows: int | None = None, persist=_keep, movies: DataFrame | None = None) -> EffectModel:
    """Refits the four effects on ``dev`` with residuals from a frozen, earlier model.

    b_m = sum(r - mu)/(n + lam); b_u = sum(r - mu - a_m)/(n + lam);
    b_g = sum(r - mu - a_m - a_u)/(n + lam); b_y = sum(r - mu - a_m - a_u - a_g)/(n + lam),
    where a_m, a_u, a_g are the frozen model's first value column. This is how the
    published final model was refitted. Two scans of ``dev``.
    """
    c = F.col(copies)
    a_m = frozen.tables["movie"].select("movieId", F.col("v0").alias("a_m"))
    a_u = maybe_broadcast(frozen.tables["user"].select("userId", F.col("v0").alias("a_u")), user_rows)
    a_g = frozen.tables["genres"].select("genres", F.col("v0").alias("a_g"))
    model = EffectModel(mu, (float(lam),))

    user = dev.join(broadcast_if_within(a_m), "movieId", "left").groupBy("userId").agg(
        F.sum(c).alias("n_rows"), F.sum(c * (F.col("rating") - F.lit(mu) - F.col("a_m"))).alias("_s")
    )
    model.tables["user"] = persist(user.select("userId", _shrunk(F.col("_s"), F.col("n_rows"), lam).alias("v0"), "n_rows"), "user")

    level = dev.join(a_u, "userId", "left").groupBy(*_level_keys(movies)).agg(
        F.sum(c).alias("n"),
        F.sum(c * (F.col("rating") - F.lit(mu))).alias("s"),
        F.sum(c * F.col("a_u")).alias("au"),
    )
    level = with_movies(level, movies).join(a_m, "movieId", "left")
    level = persist(null_safe_join(level, broadcast_if_within(a_g), ["genres"], "left"), "movie_residuals")
    movie = level.groupBy("movieId").agg(F.sum("n").alias("n_rows"), F.sum("s").alias("_s"))
    model.tables["movie"] = persist(movie.select("movieId", _shrunk(F.col("_s"), F.col("n_rows"), lam).alias("v0"), "n_rows"), "movie")
    r_g = F.col("s") - F.col("n") * F.col("a_m") - F.col("au")
    genres = level.groupBy("genres").agg(F.sum("n").alias("n_rows"), F.sum(r_g).alias("_s"))
    model.tables["genres"] = persist(genres.select("genres", _shrunk(F.col("_s"), F.col("n_rows"), lam).alias("v0"), "n_rows"), "genres")
    year = level.groupBy("movieYear").agg(F.sum("n").alias("n_rows"), F.sum(r_g - F.col("n") * F.col("a_g")).alias("_s"))
    model.tables["year"] = persist(year.select("movieYear", _shrunk(F.col("_s"), F.col("n_rows"), lam).alias("v0"), "n_rows"), "year")
    return model


def attach_effects(rows: DataFrame, model: EffectModel, effects: list[str] | None = None,
                   user_rows: int | None = None, movie_rows: int | None = None,
                   movies: DataFrame | None = None) -> DataFrame:
    """Looks up each effect on the row's own key: movieId, userId, genres and movieYear
    (the last two with null equal to null). Adds columns ``{effect}_v{i}``, and genres and
    movieYear if ``movies`` gives them."""
    effects = effects or model.effect_names()
    out = rows
    # The only lookup that may shuffle the rows comes first, while they are narrow.
    for name, key, _ in sorted(EFFECTS, key=lambda e: e[0] != "user"):
        if name == "movie":
            out = with_movies(out, movies)
        if name not in effects:
            continue
        t = model.tables[name]
        vals = [x for x in t.columns if x.startswith("v") and x[1:].isdigit()]
        t = t.select(key, *[F.col(x).alias(f"{name}_{x}") for x in vals])
        if name in ("genres", "year"):
            out = null_safe_join(out, broadcast_if_within(t), [key], "left")
        elif name == "movie":
            out = out.join(broadcast_if_within(t) if movie_rows is None else maybe_broadcast(t, movie_rows), key, "left")
        else:
            out = out.join(maybe_broadcast(t, user_rows), key, "left")
    return out


def prediction(model: EffectModel, effects: list[str], i: int = 0) -> Column:
    """mu plus the named effects' i-th value column; null when any effect is missing."""
    expr = F.lit(model.mu)
    for name in effects:
        expr = expr + F.col(f"{name}_v{i}")
    return expr


def effect_rows(model: EffectModel, i: int = 0, include_mu: bool = False, mu_rows: int | None = None) -> DataFrame:
    """One row per effect and key: effect, key (as text), value, n_rows."""
    parts = []
    for name, key, _ in EFFECTS:
        if name not in model.tables:
            continue
        t = model.tables[name]
        parts.append(t.select(
            F.lit(name).alias("effect"),
            F.col(key).cast("string").alias("key"),
            F.col(f"v{i}").cast("double").alias("value"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if include_mu:
        spark = out.sparkSession
        mu = spark.createDataFrame([("mu", None, float(model.mu), mu_rows)], "effect string, key string, value double, n_rows bigint")
        out = mu.unionByName(out)
    return out
