"""Reusable DataFrame operators the report jobs are composed of."""

from carelens.operators.topn import latest_per_key, earliest_per_key, top_k_per_group
from carelens.operators.joins import (
    broadcast_if_small, in_portions, left_join_spreading_nulls, lookup_join, with_match_key, with_spread_key,
)
from carelens.operators.counts import distinct_flag_counts
from carelens.operators.union import union_padded

__all__ = [
    "latest_per_key", "earliest_per_key", "top_k_per_group",
    "broadcast_if_small", "in_portions", "left_join_spreading_nulls", "lookup_join", "with_match_key", "with_spread_key", "distinct_flag_counts", "union_padded",
]
