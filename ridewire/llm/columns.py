"""Keeps a table's other columns out of an operator's way, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWN = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, and all its other columns in one, ``_others``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN]
    return docs.select(*OWN, (F.struct(*others) if others else F.lit(None)).alias("_others"))


def put_back(docs: DataFrame, names: list[str], *more: str) -> DataFrame:
    """The columns ``names`` of the table that was set aside, and the columns ``more`` added since."""
    return docs.select(*[F.col(c) if c in OWN else F.col(f"_others.`{c}`").alias(c) for c in names], *more)
