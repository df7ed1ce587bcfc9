"""Generic column checks: uniqueness, not-null, accepted values and referential integrity.

Each function runs multiple named checks at once and returns ``check_name, offending_value,
row_count``. Rows are aggregated by value before further processing, so even a heavily skewed
value is reduced to a single row.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    elt,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    when,
    xxhash64,
)

from waybill.functions.columns import aliased_exprs
from waybill.operators.frames import union_all
from waybill.operators.selective_join import prefilter_by_keys
from waybill.operators.sizing import is_small
from waybill.session import reliable_checkpoint


class TableColumn(NamedTuple):
    """A DataFrame and the name of the column to check."""

    rows: DataFrame
    name: str


def _is_present(_check: str, column: Column) -> Column:
    return column.isNotNull()


def _stack_check_values(
    columns: Mapping[str, TableColumn],
    wanted: Callable[[str, Column], Column] = _is_present,
) -> DataFrame:
    """Unpivot each check's values that match ``wanted`` into ``check_no, value``, scanning each table once.

    The predicate is pushed down to the file scan, so a selective filter skips most row groups.
    """
    check_names = list(columns)
    columns_by_table: dict[DataFrame, dict[int, Column]] = defaultdict(dict)
    for check_no, column in enumerate(columns.values()):
        columns_by_table[column.rows][check_no] = col(column.name)

    def unpivot_table(df: DataFrame, check_columns: Mapping[int, Column]) -> DataFrame:
        conditions = [
            wanted(check_names[check_no], column)
            for check_no, column in check_columns.items()
        ]
        exploded_checks = posexplode(
            array(*map(when, conditions, check_columns))
        ).alias("place", "check_no")
        value = elt(
            col("place") + 1,
            *[column.cast("string") for column in check_columns.values()],
        )
        check_rows = df.filter(reduce(operator.or_, conditions)).select(
            "*", exploded_checks
        )
        return check_rows.filter("check_no IS NOT NULL").select(
            "check_no", value.alias("value")
        )

    return union_all(
        unpivot_table(df, check_columns)
        for df, check_columns in columns_by_table.items()
    )


def _sum_occurrences(
    value_counts: DataFrame, check_names: Collection[str], value_expr: str = "value"
) -> DataFrame:
    """Sum ``occurrences`` per check and offending value."""
    grouped = value_counts.groupBy(
        "check_no", *aliased_exprs(offending_value=value_expr)
    )
    check_name = lit(list(check_names))[col("check_no")].alias("check_name")
    return grouped.agg(*aliased_exprs(row_count="sum(occurrences)")).select(
        check_name, "offending_value", "row_count"
    )


def repeated_values(columns: Mapping[str, TableColumn]) -> DataFrame:
    """Count rows per duplicate value. Passing rows are counted under a null ``offending_value``.

    The first pass shuffles only hashes. A column is rescanned for the actual values only if it
    has a duplicate hash.
    """
    hash_counts = (
        _stack_check_values(columns)
        .groupBy("check_no", *aliased_exprs(hash="xxhash64(value)"))
        .count()
    )
    by_duplicate_hash = hash_counts.groupBy(
        "check_no", *aliased_exprs(hash="if(count > 1, hash, NULL)")
    )
    candidate_hashes = reliable_checkpoint(
        by_duplicate_hash.agg(*aliased_exprs(occurrences="sum(count)"))
    )
    candidate_counts = dict(
        candidate_hashes.dropna().groupBy("check_no").count().collect()
    )
    base_counts = candidate_hashes.selectExpr(
        "check_no", "string(NULL) AS value", "occurrences"
    )
    if not candidate_counts:
        return _sum_occurrences(base_counts, columns)

    checks_to_rescan = {
        check for check_no, check in enumerate(columns) if check_no in candidate_counts
    }
    values = _stack_check_values(
        columns,
        lambda check, column: column.isNotNull() & lit(check in checks_to_rescan),
    )
    candidates = prefilter_by_keys(
        values.withColumn("hash", xxhash64("value")),
        candidate_hashes,
        ["check_no", "hash"],
        sum(candidate_counts.values()),
    )
    duplicates = candidates.groupBy("check_no", "value").count().filter("count > 1")
    # Count duplicate rows under their own value and subtract them from the null (passing) group.
    adjustments = duplicates.selectExpr(
        "check_no", "stack(2, value, count, NULL, -count) AS (value, occurrences)"
    )
    return _sum_occurrences(base_counts.union(adjustments), columns)


def count_orphaned_values(
    children: Mapping[str, TableColumn], parents: Mapping[str, TableColumn]
) -> DataFrame:
    """Count rows per orphaned foreign key value. Passing rows are counted under a null ``offending_value``."""
    broadcast_checks: dict[DataFrame, dict[str, str]] = defaultdict(dict)
    shuffle_checks = {}
    for check, child in children.items():
        if is_small(parents[check].rows):
            broadcast_checks[child.rows][check] = child.name
        else:
            shuffle_checks[check] = child
    counts = [
        _count_orphans_by_lookup(df, columns, parents)
        for df, columns in broadcast_checks.items()
    ]
    return union_all(
        [*counts, _count_orphans_by_shuffle(shuffle_checks, parents)]
        if shuffle_checks
        else counts
    )


def _count_orphans_by_lookup(
    df: DataFrame, columns: Mapping[str, str], parents: Mapping[str, TableColumn]
) -> DataFrame:
    """Check a table's foreign keys against small, broadcast parents in one pass, aggregating valid rows together."""
    joined = df.select(
        *[
            col(name).cast("string").alias(f"key_{n}")
            for n, name in enumerate(columns.values())
        ]
    )
    group_exprs = []
    for n, check in enumerate(columns):
        parent_keys = (
            parents[check]
            .rows.select(col(parents[check].name).cast("string").alias(f"member_{n}"))
            .distinct()
        )
        joined = joined.join(
            broadcast(parent_keys), expr(f"key_{n} = member_{n}"), "left"
        )
        group_exprs += [
            f"key_{n} IS NOT NULL AS is_set_{n}",
            f"if(member_{n} IS NULL, key_{n}, NULL) AS orphan_{n}",
        ]
    stack_args = ", ".join(
        f"'{check}', is_set_{n}, orphan_{n}" for n, check in enumerate(columns)
    )
    return (
        joined.groupBy(*map(expr, group_exprs))
        .count()
        .selectExpr(
            "count",
            f"stack({len(columns)}, {stack_args}) AS (check_name, is_set, offending_value)",
        )
        .filter("is_set")
        .groupBy("check_name", "offending_value")
        .agg(*aliased_exprs(row_count="sum(count)"))
    )


def _count_orphans_by_shuffle(
    children: Mapping[str, TableColumn], parents: Mapping[str, TableColumn]
) -> DataFrame:
    parent_keys = _stack_check_values({check: parents[check] for check in children})
    all_keys = (
        _stack_check_values(children)
        .withColumn("is_parent", lit(False))
        .union(parent_keys.withColumn("is_parent", lit(True)))
    )
    value_counts = all_keys.groupBy("check_no", "value").agg(
        *aliased_exprs(
            occurrences="count_if(NOT is_parent)", is_listed="bool_or(is_parent)"
        )
    )
    return _sum_occurrences(value_counts, children, "if(is_listed, NULL, value)")


def unaccepted_values(
    columns: Mapping[str, TableColumn], accepted: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count rows per value outside each check's accepted set. Nulls pass."""
    violations = _stack_check_values(
        columns, wanted=lambda check, column: ~column.isin(*accepted[check])
    )
    return _sum_occurrences(violations.withColumn("occurrences", lit(1)), columns)


def missing_values(columns: Mapping[str, TableColumn]) -> DataFrame:
    """Count nulls per check, reporting the string 'NULL' as the ``offending_value``."""
    violations = _stack_check_values(columns, wanted=lambda _, column: column.isNull())
    return _sum_occurrences(
        violations.withColumn("occurrences", lit(1)), columns, "coalesce(value, 'NULL')"
    )


def profile_nulls(
    table_name: str, df: DataFrame, required: Collection[str]
) -> DataFrame:
    """Count the nulls in every column of a table. A ``required`` column fails if it has any."""
    null_counts = array(*[count_if(df[i].isNull()) for i in range(len(df.columns))])
    stats = df.agg(
        count("*").alias("row_count"),
        map_from_arrays(lit(df.columns), null_counts).alias("nulls"),
    )
    is_required = col("column_name").isin(*required)
    return stats.select(
        "row_count", explode("nulls").alias("column_name", "null_count")
    ).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        is_required.alias("is_required"),
        (~is_required | (col("null_count") == 0)).alias("passed"),
    )
