"""Factor models as two DataFrames.

A model is a user table and an item table, each ``(id INT, features
ARRAY<DOUBLE>)``, plus its rank.  Trained, loaded and stored-vector models
share this shape, so scoring has one code path.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.vectors import as_double_array


@dataclass
class FactorModel:
    """User and item factors of one model; ``als`` is the fitted ALSModel when there is one."""

    users: DataFrame
    items: DataFrame
    rank: int
    als: Any = None

    def side(self, name: str) -> DataFrame:
        """``'user'`` or ``'item'`` factors."""
        return {"user": self.users, "item": self.items}[name]

    def rows(self) -> DataFrame:
        """Both sides as ``(side, id, features)`` rows."""
        return self.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.items.select(F.lit("item").alias("side"), "id", "features")
        )


def _side(vectors: DataFrame, id_col: str, model: str) -> DataFrame:
    return vectors.where(F.col("model") == model).select(
        F.col(id_col).cast("int").alias("id"), as_double_array(F.col("features")).alias("features")
    )


def model_rank(vectors: DataFrame, model: str) -> int:
    """The rank of a stored model: the length of its vectors (one small aggregate)."""
    row = vectors.where(F.col("model") == model).agg(F.max(F.size("features")).alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError(f"model {model!r} has no vectors")
    return int(row["r"])


def from_vectors(user_vectors: DataFrame, item_vectors: DataFrame, model: str, rank: int | None = None) -> FactorModel:
    """Select one stored model from the ``user_vectors`` / ``item_vectors`` tables.

    Ids are cast to 32-bit ints; under ANSI mode an id outside that range
    fails the job rather than wrapping.
    """
    if rank is None:
        rank = model_rank(item_vectors, model)
    return FactorModel(
        users=_side(user_vectors, "user_id", model),
        items=_side(item_vectors, "item_id", model),
        rank=rank,
    )


def from_rows(rows: DataFrame, rank: int) -> FactorModel:
    """Build a model from ``(side, id, features)`` rows."""
    def pick(side: str) -> DataFrame:
        return rows.where(F.col("side") == side).select(
            F.col("id").cast("int").alias("id"), as_double_array(F.col("features")).alias("features")
        )

    return FactorModel(users=pick("user"), items=pick("item"), rank=rank)
