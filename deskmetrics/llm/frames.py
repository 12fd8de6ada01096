"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_limit

DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Return the document key, a ``DOC_KEY_TYPE`` struct that can be joined and sorted on even if the id is null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and the ``text``, with null text converted to an empty string."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salt(spark: SparkSession, *salt_by: Column | str) -> Column:
    """Return a deterministic salt that can spread the rows of one key across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*salt_by), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    ).cast("int")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    table_size: int | None = None,
) -> DataFrame:
    """Join ``table`` to ``df``, whose join keys may be arbitrarily skewed.

    ``df`` is salted by the ``salt_by`` column, and each row of ``table`` is replicated only for the salts that occur
    with its key. If ``table_size``, its value count, is given and within the broadcast limit, it is broadcast instead.
    """
    spark = df.sparkSession
    if table_size is not None and table_size <= broadcast_limit(spark):
        return df.join(F.broadcast(table), list(join_keys), how)
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, salt(spark, salt_by))
    salted_table = (
        salted_df.select(*join_keys, salt_col).distinct().join(table, list(join_keys))
    )
    return salted_df.join(salted_table, [*join_keys, salt_col], how).drop(salt_col)


def annotate_documents(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives each document's annotation row as a struct, which is null if there is no match.
    ``annotations`` has at most one row per ``doc``. It is the build side of a hash join, so no text is ever sorted.
    """
    key_col = unique_column_name(docs, "doc")
    annotation_col = unique_column_name(docs, "facts")
    annotation_structs = annotations.select(
        F.struct(*annotations.columns).alias(annotation_col)
    ).hint("shuffle_hash")
    joined = docs.withColumn(key_col, document_key()).join(
        annotation_structs, F.col(key_col) == F.col(annotation_col)["doc"], "left"
    )
    return joined.withColumns(build_columns(F.col(annotation_col))).drop(
        key_col, annotation_col
    )
