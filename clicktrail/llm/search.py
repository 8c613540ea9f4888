"""Exact top-k search by inner product, pruned with a table of pivots.

For vectors q and x, ``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2``, so a lower bound
of their distance is an upper bound of the score.  The distances to many pivots
are known for all vectors.  They fix where a vector stands in the space that
the pivots span, and how far outside it; in that smaller space two vectors are
at most as far apart as they are, and never closer than any single pivot proves.
Candidates are evaluated in the order of the bound, until no later one can reach
the query's k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import stored

# Up to here, sums of whole numbers are exact in double precision.
EXACT = float(1 << 53)
LAST = (1 << 63) - 1
STEP = 128
MOST_TASKS = 20_000


def standing(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where points stand in the space of the pivots, and how far outside it."""
    basis, _ = np.linalg.qr(pivots.T.astype(float))
    inside = points.astype(float) @ basis
    return inside, np.sqrt(np.maximum((points.astype(float) ** 2).sum(1) - (inside**2).sum(1), 0))


def best_rows(query: np.ndarray, bound: np.ndarray, rows: np.ndarray, ties: np.ndarray, k: int) -> tuple[list, int]:
    """The ``k`` best rows as (score, place), and how many were evaluated; equal scores go to the smaller ``ties``."""
    order, scores, places, seen = np.argsort(-bound, kind="stable"), np.empty(0, rows.dtype), np.empty(0, np.int64), 0
    for a in range(0, len(order), STEP):
        some = order[a : a + STEP]
        if bound[some[0]] == -np.inf or len(scores) == k and bound[some[0]] < scores[-1]:
            break
        some = some[bound[some] > -np.inf]
        seen += len(some)
        scores, places = np.append(scores, rows[some] @ query), np.append(places, some)
        first = np.lexsort((ties[places], -scores))[:k]
        scores, places = scores[first], places[first]
    return list(zip(scores.tolist(), places.tolist())), seen


def block_top(queries: pd.DataFrame, others: pd.DataFrame, pivots: np.ndarray, k: int) -> Iterator[tuple[int, int, int, int]]:
    """The ``k`` best of a block of rows for each query: query row, tie value, row and score."""
    q, x = (np.array(df["vector"].tolist(), np.int64).reshape(len(df), -1) for df in (queries, others))
    # Matrices of doubles are faster; sums too large for them stay integers, without bounds.
    largest = max(float(np.abs(m.astype(float)).max(initial=0)) for m in (q, x))
    exact = 4 * q.shape[1] * largest**2 < EXACT
    bounds = np.zeros((len(q), len(x)))
    if exact:
        (q_in, q_out), (x_in, x_out) = standing(q, pivots), standing(x, pivots)
        # Rounding never lowers a bound below the score.
        bounds = q_in @ x_in.T + np.outer(q_out, x_out)
        bounds += 1 + 1e-6 * np.outer(np.linalg.norm(q.astype(float), axis=1), np.linalg.norm(x.astype(float), axis=1))
        q, x = q.astype(float), x.astype(float)
    else:
        bounds += np.inf
    rows, ties = others["row"].to_numpy(), others["tie"].to_numpy()
    for query, own, bound in zip(q, queries["row"], bounds):
        bound[rows == own] = -np.inf
        for score, place in best_rows(query, bound, x, ties, k)[0]:
            yield int(own), int(ties[place]), int(rows[place]), int(score)


def top_by_inner_product(vectors: DataFrame, is_query, k: int = 20, pivots: int = 48, block_rows: int = 4096) -> DataFrame:
    """For each query vector, the ``k`` others with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of 64-bit integers;
    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, a missing one
    last.  Every row counts for itself, also where ids repeat: it is compared
    with all rows but itself.  Null vectors, or with a null component, take no
    part.  Vectors are compared with those of their own length.

    Queries and vectors are dealt into blocks of about ``block_rows``, and
    every pair of blocks is one group.  Each group returns ``k`` rows per
    query, so no step holds more than two blocks.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda c: c.isNull())
    rows = stored(
        vectors.where(whole).select(
            "vec_id", "vector", F.size("vector").alias("size"), F.coalesce(is_query, F.lit(False)).alias("query"),
            F.coalesce("vec_id", F.lit(LAST)).alias("tie"), F.monotonically_increasing_id().alias("row"),
        ),
        "vectors",
    )
    counts = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    row_blocks, query_blocks = (1 + n // block_rows for n in counts)
    # A few vectors serve as pivots; any vectors would be right.
    chosen = rows.orderBy(F.xxhash64("row")).limit(4 * pivots).select("size", "vector").collect()
    table: dict[int, list[list[int]]] = {}
    for size, vector in chosen:
        if len(table.setdefault(size, [])) < min(pivots, size):
            table[size].append(vector)

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int, int]] = []
        if len(queries) and len(others):
            size = int(queries["size"].iloc[0])
            points = np.array(table.get(size, []), np.int64).reshape(len(table.get(size, [])), size)
            found = list(block_top(queries, others, points, k))
        return pd.DataFrame(found, columns=["own", "tie", "row", "score"])

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    block, columns = F.xxhash64("row", F.lit("block")), ["row", "tie", "vector", "size"]
    queries = rows.where("query").select(*columns, F.pmod(block, F.lit(query_blocks)).alias("a"), numbers(row_blocks).alias("b"))
    others = rows.select(*columns, numbers(query_blocks).alias("a"), F.pmod(block, F.lit(row_blocks)).alias("b"))
    # A fixed number of tasks: blocks are small in bytes, so Spark would put many in one task.
    tasks = min(row_blocks * query_blocks, MOST_TASKS)
    queries, others = (df.repartition(tasks, "size", "a", "b") for df in (queries, others))
    pairs = queries.groupBy("size", "a", "b").cogroup(others.groupBy("size", "a", "b"))
    best = pairs.applyInPandas(compare, "own long, tie long, row long, score long")
    order = Window.partitionBy("own").orderBy(F.desc("score"), "tie", "row")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = rows.select("row", "vec_id")
    return (
        top.join(ids, "row")
        .join(ids.select(F.col("row").alias("own"), F.col("vec_id").alias("query_id")), "own")
        .select("query_id", "rank", "vec_id", "score")
    )
