"""Expected total rewards in an absorbing Markov chain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.joins import skew_aware_join
from deskmetrics.session import materialize

# A chain that has not been absorbed after 2^40 steps is treated as non-absorbing.
_DOUBLINGS = 40


def compute_expected_rewards(
    states: DataFrame,
    transitions: DataFrame,
    reward_cols: Sequence[str],
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the expected total of each reward from each ``state`` until absorption.

    ``states`` has a ``state`` column and the ``reward_cols``, non-negative doubles earned on each visit.
    ``transitions`` has ``state``, ``next_state`` and ``probability``.

    A single table holds the n-step rewards and transition probabilities. Each self-join doubles n until the
    unabsorbed probability mass is within ``tolerance``. Raises :class:`ArithmeticError` if this does not
    converge because absorption is unreachable from some state.
    """
    step_rewards = states.unpivot("state", list(reward_cols), "reward", "amount")
    step_transitions = transitions.select(
        "state", "next_state", F.col("probability").alias("amount")
    )
    n_step = step_rewards.unionByName(step_transitions, allowMissingColumns=True)
    is_transition = F.isnull("reward")
    for _ in range(_DOUBLINGS):
        n_step = materialize(n_step)
        num_rows, unabsorbed_mass = n_step.agg(
            F.count("*"), F.sum(F.when(is_transition, F.col("amount")))
        ).first()
        if (unabsorbed_mass or 0) <= tolerance:
            totals = (
                F.sum(F.when(F.col("reward") == name, F.col("amount"))).alias(name)
                for name in reward_cols
            )
            return n_step.groupBy("state").agg(*totals)
        first_half = (
            n_step.where(is_transition)
            .select("state", "next_state", "amount")
            .toDF("start", "state", "chance")
        )
        second_half = skew_aware_join(
            first_half, n_step, ["state"], ["start"], num_rows
        ).select(
            F.col("start").alias("state"),
            "next_state",
            "reward",
            (F.col("chance") * F.col("amount")).alias("amount"),
        )
        unioned = n_step.where(~is_transition).unionByName(second_half)
        n_step = unioned.groupBy("state", "next_state", "reward").agg(
            F.sum("amount").alias("amount")
        )
    raise ArithmeticError(
        "The expected totals do not converge: the chain cannot end from every state."
    )
