"""Dynamic data masking: each model is stored once, and PII is masked at read time by audience.

Masked values are null rather than hashed. Tracking numbers are short and predictable, so an unsalted
hash could be brute-forced. The salted keys remain available for joining and grouping.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waybill.models.documentation import PII_COLUMNS, list_tagged_columns
from waybill.models.warehouse import LAYOUTS, Warehouse

ANALYST, PRIVILEGED = "analyst", "privileged"
AUDIENCES = (ANALYST, PRIVILEGED)


def serve(warehouse: Warehouse, model: str, audience: str) -> DataFrame:
    """Read a core or mart model, masking it for the audience based on the stored schema's tags.

    Raises ``PermissionError`` for raw tables and for models with untagged PII columns.
    """
    if model not in LAYOUTS:
        raise PermissionError(f"{model} is no core or mart model and is not served")
    df = warehouse.read(model)
    tagged_columns = list_tagged_columns(df)
    if untagged_columns := [
        name
        for name in PII_COLUMNS
        if name in df.columns and name not in tagged_columns
    ]:
        raise PermissionError(
            f"{model} is not served while {', '.join(untagged_columns)} lacks its masking tag"
        )
    return _mask_for_audience(df, tagged_columns, audience)


def mask_result(df: DataFrame, audience: str) -> DataFrame:
    """Mask a query result. Joins and aggregations can drop tags, so PII columns are also matched by name."""
    return _mask_for_audience(
        df, {*list_tagged_columns(df), *PII_COLUMNS} & set(df.columns), audience
    )


def publish_views(warehouse: Warehouse, audience: str) -> None:
    """Register each stored model as a temporary view of the same name, masked for the audience."""
    for model in warehouse.stored_models():
        serve(warehouse, model, audience).createOrReplaceTempView(model)


def _mask_for_audience(
    df: DataFrame, pii_columns: Collection[str], audience: str
) -> DataFrame:
    if audience not in AUDIENCES:
        raise ValueError(
            f"unknown audience {audience!r}; choose from {', '.join(AUDIENCES)}"
        )
    if audience == PRIVILEGED:
        return df
    return df.withColumns(
        {name: lit(None).cast(df.schema[name].dataType) for name in pii_columns}
    )
