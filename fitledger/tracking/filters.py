"""Searching runs with filters written as text, such as ``metrics.rmse < 3.5 AND tags.author = 'ada'``.

A filter joins comparisons with AND, in any case, and an empty one matches every run. A comparison has a field, one of
``= != < <= > >=``, and a number or a text in single quotes, within which a quote is doubled. Fields are
``metrics.<key>``, ``params.<key>``, ``tags.<key>`` and ``attributes.<column>``; a key with blanks or signs stands in
backticks or double quotes.

The field decides how values compare: metrics and ids as numbers, times as whole milliseconds since 1970 in UTC, and all
else as text in code point order, so that ``'50'`` exceeds ``'100'``. What is absent, null or not finite never matches,
not even with ``!=``.
"""

import math
import operator
import re
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from fitledger.functions.numbers import from_epoch_micros
from fitledger.operators.ranking import add_row_numbers, top_k
from fitledger.tracking.fields import best_first_order, metric
from fitledger.tracking.rankings import COMPARISONS

ID_ATTRIBUTES = ("run_id", "parent_run_id")
TIME_ATTRIBUTES = ("start_time", "end_time")
ATTRIBUTES = (
    *ID_ATTRIBUTES,
    *TIME_ATTRIBUTES,
    "experiment",
    "run_name",
    "status",
    "artifact_uri",
)
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,9})?"
# Clamping bound: no timestamp is this many milliseconds from the Unix epoch.
MAX_MILLISECONDS = 10**15
MAX_ID = 2**63 - 1


class FilterError(ValueError):
    """Raised for a malformed filter. ``position`` is the zero-based character offset of the error."""

    def __init__(self, text: str, position: int, expected: str):
        found = (
            repr(text[position : position + 20]) if position < len(text) else "the end"
        )
        super().__init__(
            f"The filter needs {expected} at position {position}, but has {found}."
        )
        self.position = position


class Comparison(NamedTuple):
    scope: str
    key: str
    sign: str
    value: str

    @property
    def is_numeric(self) -> bool:
        return self.scope == "metrics" or (
            self.scope == "attributes" and self.key in ID_ATTRIBUTES + TIME_ATTRIBUTES
        )

    def condition(self) -> Column:
        """Build the predicate. Attributes are compared in their stored type to allow predicate pushdown."""
        compare = COMPARISONS[self.sign]
        column = col(self.key if self.scope == "attributes" else self.scope)
        if self.scope == "metrics":
            return compare(metric(self.key), float(self.value))
        if not self.is_numeric:
            return compare(
                column if self.scope == "attributes" else column[self.key], self.value
            )

        def at_least(bound: int) -> Column:
            if self.key in TIME_ATTRIBUTES:
                return column >= from_epoch_micros(
                    lit(1000 * min(max(bound, -MAX_MILLISECONDS), MAX_MILLISECONDS))
                )
            return column > MAX_ID if bound > MAX_ID else column >= max(bound, ~MAX_ID)

        return _compare_integer(at_least, self.sign, Decimal(self.value))


def parse_filter(text: str) -> list[Comparison]:
    """Parse a filter string into comparisons. Raises ``FilterError`` at the first syntax error."""
    comparisons, position = [], len(text) - len(text.lstrip())

    def consume(pattern: str, expected: str) -> str:
        nonlocal position
        if not (match := re.compile(rf"(?:{pattern})\s*").match(text, position)):
            raise FilterError(text, position, expected)
        position = match.end()
        return match[match.lastindex]

    while position < len(text):
        if comparisons:
            consume(r"((?i:and))\b", "AND")
        scope = consume(
            r"(metrics|params|tags|attributes)\.",
            "metrics., params., tags. or attributes.",
        )
        if scope == "attributes":
            key = consume(
                rf"({'|'.join(ATTRIBUTES)})\b", f"one of {', '.join(ATTRIBUTES)}"
            )
        else:
            key = consume(r"""`([^`]+)`|"([^"]+)"|([^\s=!<>'"`]+)""", "a key")
        comparison = Comparison(
            scope, key, consume("(!=|[<>]=?|=)", "one of = != < <= > >="), ""
        )
        if comparison.is_numeric:
            value = consume(rf"({NUMBER_PATTERN})|'({NUMBER_PATTERN})'", "a number")
        else:
            value = consume(
                rf"({NUMBER_PATTERN})|'((?:[^']|'')*+)'",
                "a number or a text in single quotes",
            ).replace("''", "'")
        comparisons.append(comparison._replace(value=value))
    return comparisons


def matches(text: str) -> Column:
    """Return a predicate that is true for runs matching the filter string."""
    return reduce(
        operator.and_,
        (comparison.condition() for comparison in parse_filter(text)),
        lit(True),
    )


def search_by_text(
    runs: DataFrame,
    filters: Sequence[str],
    experiments: Sequence[str] = (),
    order_by: str = "r2_score",
    ascending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Evaluate all filters (``search_no``, 1-based) in one scan and rank their matches by a metric per experiment.

    Runs missing the metric sort last, and ties go to the lower id. ``limit`` applies per filter and experiment.
    """
    conditions = list(map(matches, filters))
    candidates = (
        runs.filter(col("experiment").isin(*experiments)) if experiments else runs
    )
    search_numbers = array_compact(
        array(*(when(condition, i) for i, condition in enumerate(conditions, 1)))
    )
    matched = candidates.filter(reduce(operator.or_, conditions)).select(
        explode(search_numbers).alias("search_no"),
        "run_id",
        "experiment",
        metric(order_by).alias("score"),
    )
    rank_args = ["search_no", "experiment"], best_first_order("score", ascending)
    ranked = (
        add_row_numbers(matched, *rank_args, "rank_no")
        if limit is None
        else top_k(matched, *rank_args, limit)
    )
    return ranked.withColumn(
        "rank_no", col("rank_no").cast("bigint")
    ).withColumnRenamed("score", order_by)


def _compare_integer(
    at_least: Callable[[int], Column], op: str, bound: Decimal
) -> Column:
    """Compare an integer exactly against a bound that may be fractional or out of range."""
    bound = min(max(bound, -(2**64)), 2**64)
    is_ge = at_least(math.ceil(bound))
    is_gt = at_least(math.floor(bound) + 1)
    is_eq = is_ge & ~is_gt
    return {
        "<": ~is_ge,
        "<=": ~is_gt,
        "=": is_eq,
        "!=": ~is_eq,
        ">=": is_ge,
        ">": is_gt,
    }[op]
