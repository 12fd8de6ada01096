"""Service-desk ticket analytics on Apache Spark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is either the
directory containing the service desk's Parquet tables or a :class:`Desk` built from DataFrames.
"""

from deskmetrics.session import build_session
from deskmetrics.sources.desk import Desk
from deskmetrics.sources.stored import read_table

__all__ = ["Desk", "build_session", "read_table"]
