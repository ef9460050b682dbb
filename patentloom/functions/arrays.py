"""Array expressions that process each document within its row, avoiding a shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal in one JVM call; ``lit`` makes several per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    An expression used inside an array lambda is otherwise evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_values(values: Column, field_name: str) -> Column:
    """Count an array's distinct values, returning sorted structs of ``field_name`` and ``n``."""

    def run_length_encode(sorted_arr: Column) -> Column:
        def mark_run_end(value: Column, index: Column) -> Column:
            return F.when(value.eqNullSafe(F.get(sorted_arr, index + 1)), -1).otherwise(
                index
            )

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                prev_end = F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
                return F.struct(
                    F.get(sorted_arr, end).alias(field_name),
                    (end - prev_end).alias("n"),
                )

            return F.transform(run_ends, encode_run)

        return bind(
            F.array_remove(F.transform(sorted_arr, mark_run_end), -1), encode_runs
        )

    return bind(F.sort_array(values), run_length_encode)


def unnest(structs: Column | str) -> Column:
    """Apply ``inline`` to an expensive array without evaluating it twice.

    For a plain column, Spark infers a non-empty filter and pushes it down, which recomputes the
    array. Wrapping the column in an expression prevents that inference.
    """
    return F.inline(F.concat(structs))


def elements(values: Column | str) -> Column:
    """Apply ``explode`` to an expensive array without evaluating it twice; see :func:`unnest`."""
    return F.explode(F.concat(values))
