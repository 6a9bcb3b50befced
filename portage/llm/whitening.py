"""Whitened embeddings: uncorrelated components of equal variance.

The covariance is never formed.  Spark multiplies it with a few vectors at a
time, in one pass over all rows, and the eigenpairs come from these products.
Entries are scaled to integers first, so that sums over all rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.eigen import largest_eigenpairs
from portage.llm.tables import Workspace, read_table

SCALE, SHIFT = 64, 1_000_000
BLOCK_BYTES = 1 << 24
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def integer_blocks(table: DataFrame) -> tuple[DataFrame, int]:
    """(blocks, length): many vectors in each row, as ``ids`` and 64-bit integers ``x``.

    An entry c becomes floor(64 * c) + 1000000.  Vectors that are null or hold null
    or non-finite entries are left out, and so are those of another length
    than most have (the larger length, if equally many) or with an entry
    beyond 2 ** 50.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**50))
    rows = table.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("c"))
    most = rows.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    at_once = max(1, BLOCK_BYTES // (8 * max(length, 1)))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for a in range(0, len(rows), at_once):
                x = np.floor(SCALE * np.stack(rows["c"].iloc[a:a + at_once].tolist())).astype(np.int64) + SHIFT
                ids = [None if pd.isna(i) else int(i) for i in rows["vec_id"].iloc[a:a + at_once]]
                yield pd.DataFrame({"ids": [ids], "x": [x.tobytes()]})

    return rows.where(F.size("c") == length).mapInPandas(scale, "ids array<bigint>, x binary"), length


def sum_over_rows(blocks: DataFrame, length: int, f: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``f`` over all blocks.  Tasks add up their own blocks, and Spark adds their sums entry by entry."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for rows in batches:
            for x in rows["x"]:
                part = f(np.frombuffer(x, np.int64).reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"entry": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = blocks.select("x").mapInPandas(add, f"entry int, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("entry")["value"].to_numpy()


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """For each row the exact sum of (n * x - total) ** 2; None where no long can hold it."""
    apart = n * x - total
    if np.abs(apart.astype(float)).max(initial=0) ** 2 * x.shape[1] < 2.0**62:
        return (apart ** 2).sum(axis=1).tolist()
    exact = (sum(int(v) ** 2 for v in row) for row in apart)
    return [v if v < 2**63 else None for v in exact]


def whiten(table: DataFrame, most: int = 32) -> DataFrame:
    """One row for each usable vector of ``table`` (vec_id, embedding) and component.

    Components are numbered by falling variance, up to ``most``.  Directions
    in which the vectors do not differ cannot be whitened and give no rows.
    Rows that repeat an id all stay.  ``identity_error`` says how far the covariance
    of the result is from the identity.
    """
    spark, work = table.sparkSession, Workspace(table.sparkSession, "whitening")
    blocks, length = integer_blocks(table)
    blocks = work.keep(blocks, "blocks")
    n = int(blocks.agg(F.sum(F.size("ids"))).first()[0] or 0)
    if not n:
        return spark.createDataFrame([], WHITENED)
    total = sum_over_rows(blocks, length, lambda x: x.sum(axis=0), "long").astype(np.int64)
    whole, rest = total // n, total % n / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    def product(vectors: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ vectors)

        return sum_over_rows(blocks, length, share).reshape(vectors.shape) / n

    variance = sum_over_rows(blocks, length, lambda x: (centred(x) ** 2).sum(axis=0)).sum() / n
    if not variance:
        return spark.createDataFrame([], WHITENED)
    values, vectors = largest_eigenpairs(product, length, most)
    some = values > 1e-10 * values[0]
    values, turn = values[some], vectors[:, some] / np.sqrt(values[some])

    def spread(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ turn
        return z.T @ z

    error = float(np.abs(sum_over_rows(blocks, length, spread).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(values)
        for rows in batches:
            for ids, data in zip(rows["ids"], rows["x"]):
                x = np.frombuffer(data, np.int64).reshape(-1, length)
                for a in range(0, len(x), 4096):
                    part = x[a:a + 4096]
                    yield pd.DataFrame({
                        "vec_id": pd.Series(ids[a:a + 4096]).astype("Int64").repeat(k).array,
                        "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(part)), "n": n,
                        "deviation": pd.Series(deviations(part, n, total), dtype="Int64").repeat(k).array,
                        "whitened": (centred(part) @ turn).ravel(), "explained": np.tile(values / variance, len(part)),
                        "identity_error": error})

    return blocks.mapInPandas(project, WHITENED)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the 32 components of largest variance."""
    return whiten(read_table(spark, base_dir, "embeddings"))
