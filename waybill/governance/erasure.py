"""Storage of recipient PII and processing of erasure requests.

Scans reference parcels, never people. The only link between the two is a narrow, restricted table,
so an erasure rewrites a few of its date partitions and leaves the fact tables unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from waybill.operators.latest import latest_per_key
from waybill.operators.salted_join import salted_join
from waybill.session import reliable_checkpoint
from waybill.sources.lake import Lake
from waybill.sources.table import ParquetTable


@dataclass(frozen=True)
class RecipientDirectory:
    """Parcel-to-recipient mapping: ``parcel_id``, an opaque ``recipient_id``, ``registered_on`` and any attributes."""

    lake: Lake

    @property
    def entries(self) -> ParquetTable:
        """Recipient table with one row per parcel, partitioned by registration date."""
        return ParquetTable(
            self.lake.folder / "restricted" / "recipients",
            "registered_on",
            ("recipient_id",),
        )

    @property
    def erasures(self) -> ParquetTable:
        """Log of opaque IDs and erasure timestamps, which prevents later loads from restoring erased data."""
        return ParquetTable(self.lake.folder / "restricted" / "erasures")

    def register(self, recipients_df: DataFrame) -> None:
        """Upsert the latest recipient record for each parcel, excluding erased recipients."""
        attribute_columns = [
            name
            for name in recipients_df.columns
            if name not in ("parcel_id", "registered_on")
        ]
        latest_df = reliable_checkpoint(
            latest_per_key(
                recipients_df, ["parcel_id"], ["registered_on", *attribute_columns]
            )
        )
        self.entries.replace_keys(
            self._not_erased(latest_df), stale_keys=latest_df.select("parcel_id")
        )

    def erase(self, requests_df: DataFrame, erased_at: datetime) -> int:
        """Delete all entries for each requested ``recipient_id`` and return the number of rows deleted.

        Requests are logged first and the entire log is then applied, so the next call also
        completes any interrupted erasure.
        """
        new_requests_df = self._not_erased(
            requests_df.select("recipient_id").dropna().distinct(),
            spread_by="recipient_id",
        )
        self.erasures.append(
            reliable_checkpoint(new_requests_df.withColumn("erased_at", lit(erased_at)))
        )
        if not self.entries.exists():
            return 0
        erased_ids_df = self.erasures.read().select("recipient_id")
        affected_df = salted_join(
            self.entries.read(), erased_ids_df, "recipient_id", "parcel_id"
        )
        counts_by_day = dict(affected_df.groupBy("registered_on").count().collect())
        if counts_by_day:
            self.entries.replace_days(
                self._not_erased(self.entries.read_days(counts_by_day)), counts_by_day
            )
        return sum(counts_by_day.values())

    def beside_parcels(self, dim_parcel: DataFrame) -> DataFrame:
        """Left join parcels to the stored recipient attributes, identifying each by its pseudonymous key."""
        entries_df = self.entries.read().drop("registered_on")
        attribute_columns = [name for name in entries_df.columns if name != "parcel_id"]
        has_recipient = isnotnull("recipient_id").alias("has_recipient")
        joined_df = dim_parcel.join(entries_df, "parcel_id", "left")
        return joined_df.select(
            "parcel__sk", "service_level", has_recipient, *attribute_columns
        )

    def _not_erased(self, df: DataFrame, spread_by: str = "parcel_id") -> DataFrame:
        """Filter out erased recipients. The join is salted to handle skewed keys, such as a returns centre."""
        if not self.erasures.exists():
            return df
        erased_ids_df = self.erasures.read().selectExpr(
            "recipient_id", "true AS _erased"
        )
        flagged_df = salted_join(df, erased_ids_df, "recipient_id", spread_by, "left")
        return flagged_df.filter("_erased IS NULL").select(*df.columns)
