"""Data dictionary generated from the stored tables, so it always stays in sync with them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.models.documentation import DESCRIPTION_KEY, MASKING_TAG_KEY
from waybill.models.warehouse import LAYOUTS, Warehouse
from waybill.operators.frames import create_literal_df, union_all
from waybill.quality.tallies import profile_nulls

_COLUMN_METADATA_SCHEMA = (
    "model string, layer string, position int, column_name string, data_type string, "
    "description string, masking_tag string"
)


def column_catalogue(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored model column, with its description, masking tag, row count and null count."""
    model_dfs = {model: warehouse.read(model) for model in warehouse.stored_models()}
    if not model_dfs:
        raise FileNotFoundError(
            f"no model has been built in {warehouse.lake.folder.path}"
        )
    metadata_rows = [
        (
            model,
            LAYOUTS[model].layer,
            position,
            field.name,
            field.dataType.simpleString(),
        )
        + (field.metadata.get(DESCRIPTION_KEY), field.metadata.get(MASKING_TAG_KEY))
        for model, df in model_dfs.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    profile_df = union_all(
        profile_nulls(model, df, required=()) for model, df in model_dfs.items()
    )
    counts_df = profile_df.selectExpr(
        "table_name AS model", "column_name", "row_count", "null_count"
    )
    return create_literal_df(
        warehouse.lake.spark, metadata_rows, _COLUMN_METADATA_SCHEMA
    ).join(counts_df, ["model", "column_name"])
