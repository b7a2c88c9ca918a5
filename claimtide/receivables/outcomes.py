"""Claim outcome probabilities, modeling each payer's status transitions as an absorbing Markov chain."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from claimtide.functions.aging import CLOSED_STATUSES
from claimtide.operators.scans import Scan, apply_by_group, next_row
from claimtide.operators.versions import get_timestamped_versions

# Pickle this module by value so executors can run the solver without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBABILITY_COLUMNS = [f"p_{status.lower()}" for status in CLOSED_STATUSES]


def count_status_transitions(versions: DataFrame) -> DataFrame:
    """Count each payer's transitions from a non-closed status to a different ``next_status``."""

    def add_next_status(df: DataFrame, scan: Scan) -> DataFrame:
        valid_versions = get_timestamped_versions(df, "claim_id").where(
            isnotnull("claim_status_code")
        )
        return scan(valid_versions, ["updated_at"], after=next_row("claim_status_code"))

    status = col("claim_status_code")
    status_versions = versions.select(
        "claim_id", "updated_at", "load_seq", "payer_id", status
    )
    return (
        apply_by_group(status_versions, ["claim_id"], add_next_status)
        .withColumn("next_status", col("after.claim_status_code"))
        .where((status != col("next_status")) & ~status.isin(*CLOSED_STATUSES))
        .groupBy("payer_id", status, "next_status")
        .agg(count("*").alias("move_count"))
    )


def compute_outcome_probabilities(moves: DataFrame) -> DataFrame:
    """Compute the probability that a claim is eventually paid, written off or voided, per payer and status.

    Each payer's chain is solved exactly in a single task whose input is one row per status pair,
    regardless of claim volume. Payer ids are returned as strings.
    """
    probability_ddl = ", ".join(f"{name} double" for name in _PROBABILITY_COLUMNS)
    per_payer = moves.withColumn("payer_id", col("payer_id").cast("string")).groupBy(
        "payer_id"
    )
    return per_payer.applyInPandas(
        _solve_absorbing_chain,
        f"payer_id string, claim_status_code string, move_count bigint, {probability_ddl}",
    )


def _solve_absorbing_chain(moves: pd.DataFrame) -> pd.DataFrame:
    from_index, statuses = pd.factorize(moves["claim_status_code"], sort=True)
    num_statuses = len(statuses)
    # The last column (index -1) collects transitions into non-closed statuses with no outgoing transitions.
    to_index = pd.Index([*statuses, *CLOSED_STATUSES]).get_indexer(moves["next_status"])
    counts = np.zeros(
        (num_statuses, num_statuses + len(CLOSED_STATUSES) + 1), dtype=np.int64
    )
    np.add.at(counts, (from_index, to_index), moves["move_count"].to_numpy())
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    to_open = transition_matrix[:, :num_statuses]
    to_closed = transition_matrix[:, num_statuses:-1]

    can_reach = to_closed > 0
    while (newly_reachable := (to_open @ can_reach > 0) & ~can_reach).any():
        can_reach |= newly_reachable
    # Exclude statuses that cannot reach a closed status, since cycles among them can make the system singular.
    can_close = can_reach.any(axis=1)
    transient_matrix = to_open[np.ix_(can_close, can_close)]
    probabilities = np.zeros_like(to_closed)
    probabilities[can_close] = np.linalg.solve(
        np.eye(len(transient_matrix)) - transient_matrix, to_closed[can_close]
    )
    probabilities = np.where(can_reach, probabilities.clip(0, 1), 0.0)

    base_columns = {
        "payer_id": moves["payer_id"].iat[0],
        "claim_status_code": statuses,
        "move_count": counts.sum(axis=1),
    }
    return pd.DataFrame(
        {**base_columns, **dict(zip(_PROBABILITY_COLUMNS, probabilities.T))}
    )
