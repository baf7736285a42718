"""Merge rules that reduce a table's incremental loads to one row per key.

The rules are written in SQL so that catalog views and the library apply the same logic. A table stores only its
rule name and keys; SQL is never read from storage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from glomera.sources.catalog import quoted

UPSERT_NO = "upsert_no"

_GREATEST_SQL = """
    SELECT greatest.*
    FROM (SELECT max_by(struct({columns}), struct({order})) AS greatest FROM {parts} GROUP BY {keys})
"""
_LEAST_SQL = "SELECT {keys}, min({order}) AS {order} FROM {parts} GROUP BY {keys}"
# Each stored part has at most one row per panel, and each row has at most one value per test.
_PANELS_SQL = """
    SELECT {keys}, size(tests) AS n_tests, tests, first_load, last_load
    FROM (
        SELECT {keys}, first_load, last_load,
            filter(found, (test, place) -> NOT test.nclp <=> get(found, place - 1).nclp) AS tests
        FROM (
            SELECT {keys}, min(first_load) AS first_load, max(last_load) AS last_load,
                sort_array(flatten(collect_list(tests))) AS found
            FROM {parts}
            GROUP BY {keys}
        )
    )
"""
_MERGE_STATEMENTS = {
    "greatest": _GREATEST_SQL,
    "least": _LEAST_SQL,
    "panels": _PANELS_SQL,
}


@dataclass(frozen=True)
class MergeRule:
    """One of three merge rules. All are associative and idempotent, so batching and duplicates do not affect results.

    ``greatest`` keeps the last row per key, sorted by the ``order`` columns. ``least`` keeps the minimum of a
    single ``order`` column. ``panels`` merges partial lab panels, keeping the lowest value for each test.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()

    def __call__(self, parts: DataFrame) -> DataFrame:
        """Merge ``parts`` into one row per key."""
        return parts.sparkSession.sql(
            self.statement("{parts}", parts.columns), parts=parts
        )

    def statement(self, parts: str, columns: Sequence[str]) -> str:
        """Build the SQL query that applies the rule to the relation ``parts`` with the given columns."""
        column_lists = {
            "keys": self.keys,
            "order": self.order,
            "columns": [name for name in columns if name != UPSERT_NO],
        }
        template_args = {
            placeholder: ", ".join(map(quoted, names))
            for placeholder, names in column_lists.items()
        }
        return _MERGE_STATEMENTS[self.name].format(parts=parts, **template_args)
