"""A narrow barrier that keeps computed columns from being recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns passed through a one-row ``inline``.

    Spark pushes a filter on a derived column (such as ``error IS NULL`` after
    parsing) below the projection that derives it, substituting the whole
    derivation into the filter: the parse then runs twice and the generated
    code can outgrow the JVM's method limit. A filter cannot move below a
    generator, so this keeps each parse single. It adds no shuffle and stays
    inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
