"""Dry-run a settings change in an isolated environment and diff the result against production."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from waybill.models.star import LandingSource, StarSchema
from waybill.models.warehouse import DIMENSIONS, STAR_MODELS, Warehouse, get_key_column
from waybill.operators.frames import create_literal_df, union_all
from waybill.operators.selective_join import selective_join
from waybill.plans.build import BuildRefusedError, is_built
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.settings import Settings
from waybill.sources.lake import Lake

# Absolute tolerance for comparing doubles, since summation order alone can cause differences this small.
TOLERANCE = 1e-9

# The models that depend on each setting, including their downstream models.
_AFFECTED_MODELS_BY_SETTING = {
    "salt": STAR_MODELS,
    "history_floor": (
        "dim_date",
        "fct_parcel_scan",
        "fct_parcel_journey",
        "service_performance_daily",
    ),
}


def dry_run_release(
    production: Warehouse, landing: LandingSource, settings: Settings
) -> DataFrame:
    """Return ``model, row_key, change, changed_columns`` for each row that the new settings would affect.

    Only the affected models are built, in the environment specified by ``settings``. The others are read
    from production, which is never written to.
    """
    candidate = Warehouse(Lake(production.lake.root, settings), production.run_at)
    if not is_built(production) or is_built(candidate):
        raise BuildRefusedError(
            "a release is tried against a built warehouse, in an environment that holds none"
        )
    changed_settings = [
        name
        for name in _AFFECTED_MODELS_BY_SETTING
        if getattr(settings, name) != getattr(production.lake.settings, name)
    ]
    affected_models = [
        model
        for model in STAR_MODELS
        if any(model in _AFFECTED_MODELS_BY_SETTING[name] for name in changed_settings)
    ]

    model_dfs = {
        model: production.read(model)
        for model in STAR_MODELS
        if model not in affected_models
    }
    for stage in (
        (*DIMENSIONS, "fct_parcel_scan"),
        ("fct_parcel_journey",),
        ("service_performance_daily",),
    ):
        star, models = StarSchema(landing, settings, **model_dfs), [
            model for model in stage if model in affected_models
        ]
        run_concurrently(
            star.spark,
            *[
                partial(candidate.write, model, getattr(star, model))
                for model in models
            ],
        )
        model_dfs |= {model: candidate.read(model) for model in models}

    empty_df = create_literal_df(
        landing.spark,
        [],
        "model string, row_key string, change string, changed_columns string",
    )
    diffs = (
        diff_rows(production.read(model), model_dfs[model]).withColumn(
            "model", lit(model)
        )
        for model in affected_models
    )
    return union_all([empty_df, *diffs])


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of a model by key. Comparisons are null-safe, and NaN equals NaN.

    Only keys and SHA-256 row hashes are shuffled at first. Rows whose hashes differ are reread and compared by column.
    """
    key = get_key_column(old_df)
    joined = _hash_rows(old_df, key, "old").join(
        _hash_rows(new_df.select(*old_df.columns), key, "new"), key, "full"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    mismatches = reliable_checkpoint(
        joined.filter("old IS DISTINCT FROM new").select(
            key, change_type.alias("change")
        )
    )

    keys_to_compare = mismatches.filter("change = 'changed'").select(key)
    key_count = keys_to_compare.count()
    changed = _find_changed_columns(
        *[
            selective_join(df, keys_to_compare, [key], "left_semi", key_count)
            for df in (old_df, new_df)
        ],
        key,
    )
    return union_all(
        [mismatches.filter("change != 'changed'"), changed]
    ).withColumnRenamed(key, "row_key")


def _hash_rows(df: DataFrame, key: str, hash_column: str) -> DataFrame:
    # Convert timestamps to epoch microseconds, since to_json would truncate them to milliseconds.
    normalized = df.withColumns(
        {
            column: unix_micros(column)
            for column, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )
    row_json = to_json(struct(*normalized.drop(key).columns))
    return normalized.select(key, unhex(sha2(row_json, 256)).alias(hash_column))


def _find_changed_columns(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    def get_name_if_changed(name: str, dtype: str) -> Column:
        old_value = col("old")[name]
        new_value = col("new")[name]
        is_equal = old_value.eqNullSafe(new_value)
        if dtype == "double":
            is_equal |= coalesce(F.abs(old_value - new_value) <= TOLERANCE, lit(False))
        return when(~is_equal, name)

    value_fields = sorted(field for field in old_df.dtypes if field[0] != key)
    row_struct = struct(*[name for name, _ in value_fields])
    joined = old_df.select(key, row_struct.alias("old")).join(
        new_df.select(key, row_struct.alias("new")), key
    )
    changed_columns = concat_ws(
        ",", *[get_name_if_changed(*field) for field in value_fields]
    )
    changes = joined.select(
        key, lit("changed").alias("change"), changed_columns.alias("changed_columns")
    )
    return changes.filter("changed_columns != ''")
