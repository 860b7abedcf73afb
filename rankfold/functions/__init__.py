"""Column expressions shared by the operators."""

from rankfold.functions.random import keyed_choice, keyed_hash, keyed_uniform, random_vector
from rankfold.functions.vectors import (
    dot, has_length, has_no_nan, sq_norm, vec_add, vec_sub,
)
from rankfold.functions.ordering import latest_key

__all__ = [
    "keyed_hash", "keyed_uniform", "keyed_choice", "random_vector",
    "dot", "sq_norm", "vec_add", "vec_sub", "has_length", "has_no_nan",
    "latest_key",
]
