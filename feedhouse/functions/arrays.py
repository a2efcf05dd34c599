"""Helpers built on Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

_SCAN_CHUNK = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates a Column at every reference, and once per element inside an array function.
    Binding it to a lambda variable avoids that for expensive expressions such as JSON parsing.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def split_on_field_change(structs: Column, field: str) -> Column:
    """Split an array of structs into consecutive runs of equal ``field``, which must be non-null."""

    def split(items: Column) -> Column:
        def get_run_end(item: Column, index: Column) -> Column:
            return when(
                ~item[field].eqNullSafe(get(items, index + 1)[field]), index + 1
            )

        def split_at(run_ends: Column) -> Column:
            def slice_run(end: Column, index: Column) -> Column:
                start = coalesce(get(run_ends, index - 1), lit(0))
                return F.slice(items, start + 1, end - start)

            return transform(run_ends, slice_run)

        return let(array_compact(transform(items, get_run_end)), split_at)

    return let(structs, split)


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan over a non-empty array of doubles, returning every intermediate state.

    ``step(previous, value)`` returns the next state; ``previous`` is null for the first value.
    Appending to an array copies it, so states are accumulated in small chunks and then flattened.
    """

    def last(array: Column) -> Column:
        return try_element_at(array, lit(-1))

    def add_chunk(chunks: Column, start: Column) -> Column:
        def add_state(states: Column, value: Column) -> Column:
            return array_append(
                states, step(coalesce(last(states), last(last(chunks))), value)
            )

        chunk = F.slice(values, start, _SCAN_CHUNK)
        states = aggregate(chunk, F.array().cast("array<double>"), add_state)
        return array_append(chunks, states)

    starts = sequence(lit(1), size(values), lit(_SCAN_CHUNK))
    return flatten(aggregate(starts, F.array().cast("array<array<double>>"), add_chunk))
