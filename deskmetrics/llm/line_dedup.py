"""Deduplicate lines shared by many documents, such as licence notices, banners and signatures."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.frames import (
    annotate_documents,
    salt,
    text_or_empty,
    select_keyed_texts,
    unique_column_name,
)
from deskmetrics.session import materialize


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Text is split on line feeds, and lines are compared with ASCII whitespace trimmed and A to Z lowercased. A line of
    at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in the document
    with the largest id, which keeps every occurrence. Documents tied on that id all keep it; null ids sort first.

    Null or empty text counts as one empty line and is returned empty. Long text is not truncated. Duplicate
    rows count as one document, but all are returned. Empty input yields an empty result.
    Other columns pass through unless they share a name with an output column.
    """
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    positions_to_drop = _find_positions_to_drop(docs, min_documents, min_chars)
    annotated_docs = annotate_documents(
        docs,
        positions_to_drop,
        lambda annotation: {
            dropped_col: F.coalesce(annotation["positions"], F.array())
        },
    )
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    output_columns = {
        "text": F.array_join(
            F.transform(positions_to_keep, lambda position: F.col(lines_col)[position]),
            "\n",
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_col).cast("long"),
    }
    return (
        annotated_docs.withColumn(lines_col, F.split(text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(dropped_col, lines_col)
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the line ``positions`` to drop for each affected ``doc``. Only hashes are shuffled, salted by document."""
    line_hashes = materialize(_hash_lines(docs, min_chars)).withColumn(
        "salt", salt(docs.sparkSession, "doc")
    )
    shared_lines = (
        line_hashes.groupBy("high", "low")
        .agg(
            F.count_distinct("doc").alias("holders"),
            F.max("doc").alias("keeper"),
            F.collect_set("salt").alias("salts"),
        )
        .where(F.col("holders") >= min_documents)
        .select("high", "low", "keeper", F.explode("salts").alias("salt"))
    )
    is_duplicate = F.coalesce(
        F.col("doc.id") != F.col("keeper.id"), F.col("doc") != F.col("keeper")
    )
    duplicate_lines = line_hashes.join(shared_lines, ["high", "low", "salt"]).where(
        is_duplicate
    )
    return materialize(
        duplicate_lines.groupBy("doc").agg(F.collect_set("position").alias("positions"))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash normalized lines to 128 bits, since 64-bit hashes would collide in a large corpus."""
    normalized_lines = F.transform(F.split("text", "\n"), _normalize_line)
    return (
        select_keyed_texts(docs)
        .select("doc", F.posexplode(normalized_lines).alias("position", "key"))
        .where(F.length("key") >= min_chars)
        .select(
            "doc",
            "position",
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
        )
    )


def _normalize_line(line: Column) -> Column:
    """Lowercase A to Z and trim whitespace. ``lower`` is much faster than ``translate``, but equivalent only on ASCII."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(line) == F.length(line), F.lower(line)
    ).otherwise(translated)
    return F.btrim(lowercased, F.lit(string.whitespace))
