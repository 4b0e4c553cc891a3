"""Sums of residuals for many penalties at once, over rows that are dealt and sorted by user."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SUMS_SCHEMA = "kind bigint, fit boolean, lam double, n double, unscored double, s double, q double"

#: Rows worked on at once. With 41 penalties, a matrix of them has 3 MB.
ROWS_AT_ONCE = 10_000


def residual_sums(mu: float, lams: tuple[float, ...]):
    """A function for ``mapInArrow`` over userId, kind, fit, rating, copies, movie_n and movie_s.

    ``fit`` marks the rows that effects are fitted on, ``movie_n`` and ``movie_s`` are the count and
    the sum of (rating - mu) of the row's movie over these. Per task, kind, fit and penalty it gives
    the rows, those without a movie or user effect, and the sums of the residuals after both
    effects and of their squares. All rows of a user have to be in one task, next to each other.
    """
    rows_at_once = ROWS_AT_ONCE

    def add_up(keys, values):
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[starts], np.add.reduceat(values[order], starts, axis=0)

    def of_users(table):
        user, kind, fit, rating, copies, movie_n, movie_s = (c.to_numpy() for c in table.columns)
        penalties = np.array(lams)
        residual = (rating - mu)[:, None] - movie_s[:, None] / (movie_n[:, None] + penalties)
        starts = np.flatnonzero(np.r_[True, user[1:] != user[:-1]])
        sizes = np.diff(np.r_[starts, len(user)])
        # Rows that take no part in the fit may lack a movie effect.
        fitted = np.where(fit[:, None], copies[:, None] * residual, 0.0)
        user_n = np.add.reduceat(np.where(fit, copies, 0.0), starts)
        known = user_n > 0
        effect = np.add.reduceat(fitted, starts, axis=0) / (np.where(known, user_n, 1.0)[:, None] + penalties)
        residual -= np.repeat(effect, sizes, axis=0)
        unscored = np.where(np.isnan(movie_n) | ~np.repeat(known, sizes), copies, 0.0)
        weighted = copies[:, None] * residual
        return add_up(kind * 2 + fit, np.column_stack([copies, unscored, weighted, weighted * residual]))

    def sums(batches):
        found, waiting, n = None, [], 0

        def take(table):
            keys, values = of_users(table)
            if found is None:
                return keys, values
            at = np.minimum(np.searchsorted(found[0], keys), len(found[0]) - 1)
            known = found[0][at] == keys
            found[1][at[known]] += values[known]
            if known.all():
                return found
            return add_up(np.r_[found[0], keys[~known]], np.r_[found[1], values[~known]])

        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            n += batch.num_rows
            if n < rows_at_once:
                continue
            # The last user's other rows may be in the next batch.
            last = batch.column(0)[-1].as_py()
            table = pa.Table.from_batches(waiting)
            whole = int(np.searchsorted(table.column(0).to_numpy(), last))
            if whole:
                found = take(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
                n -= whole
        if waiting:
            found = take(pa.Table.from_batches(waiting))
        if found is None:
            return
        keys, values = found
        count = len(lams)
        columns = [np.repeat(keys // 2, count), np.repeat(keys % 2 == 1, count), np.tile(np.array(lams), len(keys)),
                   np.repeat(values[:, 0], count), np.repeat(values[:, 1], count),
                   values[:, 2:2 + count].ravel(), values[:, 2 + count:].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "fit", "lam", "n", "unscored", "s", "q"])

    return sums
