"""Mixing sources to target weights, with whole copies of documents chosen by pivotal rounding.

Every document of a source should be taken ``target / source size`` times. Rounding each on its own would miss
the target by a sum of errors. The pivotal method (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998) moves words between two documents until one of them has a whole
number of copies, which keeps both their total and each one's expectation. It runs in SQL expressions alone.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.frames import (
    document_key,
    salted_join,
    text_or_empty,
    unique_column_name,
)
from deskmetrics.session import materialize

Weights = DataFrame | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs``, unchanged, as many times as :func:`plan_mix` says."""
    name = unique_column_name(docs, "plan")
    plan = F.col(name)
    taken = (
        _build_mix_plan(docs, weights, **options)
        .where(F.col("copies") > 0)
        .select("origin", "doc", "copies")
        .distinct()
    )
    packed = (
        materialize(taken)
        .select(F.struct("origin", "doc", "copies").alias(name))
        .hint("shuffle_hash")
    )
    chosen = docs.join(
        packed, (document_key() == plan["doc"]) & (_source_join_key() == plan["origin"])
    )
    return chosen.withColumn(
        name, F.explode(F.sequence(F.lit(1), plan["copies"]))
    ).drop(name)


def plan_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Per row: ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``copies``, ``source``.

    ``weights`` is a table of ``source`` and ``weight``, in which a missing source weighs nothing, or a sequence
    that is dealt out again and again to the sources in code-point order, null last. The options are:

    - ``budget`` (1.0): the sources share this multiple of the corpus's words, by weight.
    - ``max_epochs`` (3): no source's target is above this multiple of its size. The rest goes to the others.
    - ``seed`` (0): the same seed gives the same mix, however the rows are partitioned.
    - ``fan_in`` (64): about how many documents meet in one node of the reduction tree.

    A source's taken words miss its target by at most half of one document. Null is a source like any other. Null
    and empty texts have size 0 and no copies; long ones are counted whole. Repeated rows each add their size and
    share one decision, as if they were one document. An empty table gives an empty result. Other columns are ignored.
    """
    return _build_mix_plan(docs, weights, **options).select(
        F.col("doc.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "origin.source",
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    if fan_in < 2 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "fan_in must be at least 2, and budget and max_epochs may not be negative."
        )
    size = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    sized = materialize(
        docs.select(
            _source_join_key().alias("origin"),
            document_key().alias("doc"),
            size.alias("size"),
        )
    )
    totals = sized.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources = materialize(
        _with_targets(_with_weights(totals, weights), budget, max_epochs)
    )
    n_sources, most_rows = sources.agg(F.count("*"), F.max("source_rows")).first()

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = salted_join(
        sized, sources, ["origin"], "doc", table_size=n_sources
    ).withColumns({"whole": F.floor(rate), "fraction": rate - F.floor(rate)})
    undecided = (
        rated.where((F.col("size") > 0) & (F.col("fraction") > 0))
        .groupBy("origin", "doc", "fraction", F.col("source_rows").alias("nodes"))
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {
                "mass": F.col("fraction") * F.col("size"),
                "node": F.xxhash64(F.lit(seed), "doc"),
            }
        )
        .withColumn("node", F.pmod("node", "nodes"))
    )
    rounded_up = _round_hierarchically(
        undecided, most_rows or 1, fan_in, seed
    ).withColumn("extra", F.lit(1))
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.zeroifnull("extra")
    ).otherwise(0)
    return rated.join(rounded_up, ["origin", "doc"], "left").withColumn(
        "copies", copies
    )


def _source_join_key() -> Column:
    """The source inside a struct, where a null joins like any other value."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = weights.groupBy(_source_join_key().alias("origin")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = sources.join(given, "origin", "left")
    else:
        place = (
            F.row_number().over(Window.orderBy(F.col("origin.source").asc_nulls_last()))
            - 1
        )
        weighted = sources.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[place % len(weights)]
        )
    return weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Water-filling over one row per source, without iteration.

    Take the sources in the order in which they reach their limits. Supposing that just those before a source are
    full gives a number of words per unit of weight that is never too high, and is exact for one source.
    """
    limit = F.col("source_size") * float(max_epochs)
    in_order = Window.orderBy(F.try_divide(limit, "weight").asc_nulls_last(), "origin")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    overall = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = F.sum("source_size").over(overall) * budget - F.zeroifnull(
        F.sum(limit).over(before)
    )
    weight_left = F.sum("weight").over(overall) - F.zeroifnull(
        F.sum("weight").over(before)
    )
    supposed = sources.withColumn(
        "level", F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left))
    )
    target = F.least(
        limit, F.col("weight") * F.zeroifnull(F.max("level").over(overall))
    )
    return supposed.select(
        "origin", "source_size", "source_rows", target.alias("target")
    )


def _round_hierarchically(
    undecided: DataFrame, most_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """The ``origin`` and ``doc`` of the documents that get one more copy.

    A document holds a ``mass`` of words, between none and its ``size``. Each node of a source's tree settles all
    its documents but one, which it hands to its parent. The one left at the root is rounded to the nearest.
    """
    levels = []
    while not levels or most_nodes > 1:
        most_nodes = -(-most_nodes // fan_in)
        draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(len(levels)), "doc"), 11
        ) / float(1 << 53)
        entrant = F.struct(
            F.col("size").cast("double").alias("size"),
            "doc",
            "mass",
            draw.alias("draw"),
        )
        nodes = undecided.groupBy(
            "origin",
            F.floor(F.col("node") / fan_in).alias("node"),
            F.ceil(F.col("nodes") / fan_in).alias("nodes"),
        ).agg(F.sort_array(F.collect_list(entrant), asc=False).alias("entrants"))
        levels.append(materialize(_round_within_nodes(nodes)))
        undecided = levels[-1].where(F.col("mass") < F.col("size"))
    return (
        reduce(DataFrame.union, levels)
        .where(F.col("mass") >= F.col("size"))
        .select("origin", "doc")
    )


def _round_within_nodes(nodes: DataFrame) -> DataFrame:
    """Every entrant that still has mass after its node's duels. The largest go first, to leave a small residual."""
    nobody = _rounding_state(
        F.lit(-1), F.lit(0.0), F.lit(0.0), F.array().cast("array<int>")
    )
    numbered = F.transform(
        "entrants", lambda entrant, place: entrant.withField("place", place)
    )
    outcomes = nodes.withColumn("outcome", F.aggregate(numbered, nobody, _round_pair))
    entrants = outcomes.select(
        "origin",
        "node",
        "nodes",
        "outcome",
        F.posexplode("entrants").alias("place", "entrant"),
    )
    size = F.col("entrant.size")
    residual = F.col("outcome.mass")
    mass = (
        F.when(F.array_contains("outcome.filled", F.col("place")), size)
        .when(F.col("place") != F.col("outcome.place"), 0.0)
        .when(F.col("nodes") > 1, residual)
        .otherwise(F.round(residual / size) * size)
    )
    settled = entrants.select(
        "origin", "node", "nodes", "entrant.doc", "entrant.size", mass.alias("mass")
    )
    return settled.where(F.col("mass") > 0)


def _round_pair(holder: Column, entrant: Column) -> Column:
    """Pour as much mass as fits one way or the other, with the odds that leave both expectations unchanged.

    Either the receiver is then full and the giver holds the rest, or the giver is empty and the receiver holds all.
    """
    total = holder["mass"] + entrant["mass"]
    to_holder = F.least(holder["size"] - holder["mass"], entrant["mass"])
    to_entrant = F.least(entrant["size"] - entrant["mass"], holder["mass"])

    def pour(giver: Column, receiver: Column) -> Column:
        filled = F.array_append(holder["filled"], receiver["place"])
        receiver_full = _rounding_state(
            giver["place"], giver["size"], total - receiver["size"], filled
        )
        giver_empty = _rounding_state(
            receiver["place"], receiver["size"], total, holder["filled"]
        )
        return F.when(total >= receiver["size"], receiver_full).otherwise(giver_empty)

    holder_receives = entrant["draw"] * (to_holder + to_entrant) < to_entrant
    return F.when(holder_receives, pour(entrant, holder)).otherwise(
        pour(holder, entrant)
    )


def _rounding_state(
    place: Column, size: Column, mass: Column, filled: Column
) -> Column:
    """The one entrant of a node that is still undecided, and the places of those rounded up so far."""
    return F.struct(
        place.alias("place"),
        size.alias("size"),
        mass.alias("mass"),
        filled.alias("filled"),
    )
