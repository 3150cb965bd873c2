"""SQL over DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword DataFrame available as a view.

    ``{name}`` placeholders in the query are replaced by the view names,
    which are unique per call so concurrent jobs in one session do not
    overwrite each other's views.
    """
    names = {}
    for name, df in tables.items():
        view = f"{name}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        names[name] = view
    return spark.sql(query.format(**names))
