"""ratingkit: rating analytics and an additive rating model, built on Spark DataFrames.

The package turns a user-item rating history and a movie catalog into model input,
repeatable cold-start-safe splits, profile tables, and a regularized additive predictor

    rating ~ mu + b_movie + b_user + b_genres + b_year

with its tuning sweep, refit, scores and monitoring jobs. Every operator is a function
from DataFrames to DataFrames; ``ratingkit.plans.jobs`` wires them to table folders.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
