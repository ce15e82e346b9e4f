"""Named views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame


def view_sql(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` (replacing any view of that name) and run ``sql``.

    The view is a lazy plan: Catalyst inlines it into ``sql``, so filters and projections in the
    query still reach the underlying scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
