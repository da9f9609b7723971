"""Reusable DataFrame -> DataFrame building blocks."""

from mercadito.operators.dedupe import keep_first, nulls_last
from mercadito.operators.joins import broadcast_bounded
from mercadito.operators.ranking import top_k, top_k_per_group
from mercadito.operators.recipe import SourceSpec, stage

__all__ = [
    "SourceSpec",
    "broadcast_bounded",
    "keep_first",
    "nulls_last",
    "stage",
    "top_k",
    "top_k_per_group",
]
