"""Test data builders. All sites, merchants, tracking numbers and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.ingest.loader import Feeds
from waybill.sources import schemas

Record = dict[str, Any]

SCHEMAS = {
    "scan_feed": schemas.SCAN_FEED,
    "parcel_feed": schemas.PARCEL_FEED,
    "location_feed": schemas.LOCATION_FEED,
    "events": schemas.PRODUCT_FEED.replace("timestamp", "timestamp_ntz"),
    "scan_events": schemas.SCAN_EVENTS,
    "scan_quarantine": schemas.SCAN_QUARANTINE,
    "parcels": schemas.PARCELS,
    "locations": schemas.LOCATIONS,
    "biz_steps": schemas.BIZ_STEPS,
}

ORIGIN = "0000000000011"
HUB = "0000000000022"
DESTINATION = "0000000000033"
SITES = [
    {
        "gln": ORIGIN,
        "name": "North depot",
        "location_type": "depot",
        "city": "Northam",
        "country": "XA",
    },
    {
        "gln": HUB,
        "name": "Central hub",
        "location_type": "hub",
        "city": "Middleton",
        "country": "XA",
    },
    {
        "gln": DESTINATION,
        "name": "South depot",
        "location_type": "depot",
        "city": None,
        "country": None,
    },
]
_STEP_COLUMNS = ("biz_step", "disposition", "step_category", "is_terminal")
_STEPS_BY_LABEL = {
    "labelled": ("commissioning", "active", "origin", False),
    "collected": ("receiving", "in_progress", "origin", False),
    "departed": ("departing", "in_transit", "linehaul", False),
    "arrived": ("arriving", "in_transit", "linehaul", False),
    "on van": ("shipping", "in_transit", "delivery", False),
    "missed": ("holding", "non_sellable_other", "exception", False),
    "delivered": ("delivering", "in_possession", "delivery", True),
    "returned": ("holding", "returned", "exception", True),
}
BIZ_STEPS = [
    dict(zip(_STEP_COLUMNS, step, strict=True), step_label=label, step_sequence=index)
    for index, (label, step) in enumerate(_STEPS_BY_LABEL.items())
]
# The happy-path journey, as (step, site, hours since labelling).
JOURNEY = (
    ("labelled", ORIGIN, 0),
    ("collected", ORIGIN, 2),
    ("departed", ORIGIN, 3),
    ("arrived", HUB, 5),
    ("departed", HUB, 8),
    ("arrived", DESTINATION, 11),
    ("on van", DESTINATION, 24),
    ("delivered", DESTINATION, 28),
)


def at(day: float, hour: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from the default history start date."""
    return datetime(2026, 6, 1, tzinfo=UTC) + timedelta(days=day, hours=hour)


def arrow(table: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Record]
) -> DataFrame:
    """Return the result of :func:`arrow` as a Spark DataFrame."""
    return spark.createDataFrame(arrow(table, rows), SCHEMAS[table])


def write_tables(folder: Path, **rows: Iterable[Record]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(arrow(table, rows.get(table, ())), folder / f"{table}.parquet")
    return str(folder)


def with_load_metadata(row: Mapping[str, Any], landed_at: datetime) -> Record:
    """Return a copy of the row with ``landed_at`` and the corresponding ``load_id`` added."""
    return {**row, "landed_at": landed_at, "load_id": f"L{landed_at:%Y%m%d%H}"}


def make_scan_payload(scan: Mapping[str, Any], **overrides: Any) -> str:
    """Serialize a scan as a JSON payload in the source feed's format."""
    record = {
        "eventID": scan["event_id"],
        "eventTime": scan["event_time"].isoformat(),
        "recordTime": scan["record_time"].isoformat(),
        "epcList": [f"urn:test:item:{scan['parcel_id']}"],
        "bizStep": f"urn:test:step:{scan['biz_step']}",
        "disposition": f"urn:test:state:{scan['disposition']}",
        "bizLocation": {"id": f"urn:test:site:{scan['location_gln']}"},
        "feedOffset": scan["feed_offset"],
    }
    return json.dumps(record | overrides)


@dataclass
class FakeCarrier:
    """An in-memory source with feeds that tests append to. ``scans`` holds the expected landing row for each scan."""

    spark: SparkSession | None = None
    scans: list[Record] = field(default_factory=list)
    scan_feed: list[Record] = field(default_factory=list)
    parcel_feed: list[Record] = field(default_factory=list)
    location_feed: list[Record] = field(default_factory=list)

    def __post_init__(self) -> None:
        for site in SITES:
            self.site(**site)

    def site(self, **attributes: Any) -> None:
        """Append a record to the location feed."""
        self.location_feed.append(
            {"record_no": len(self.location_feed) + 1, **attributes}
        )

    def parcel(
        self, parcel_id: str | None, promised: datetime, **attributes: Any
    ) -> None:
        """Append a record to the parcel feed."""
        defaults = {
            "merchant_id": "M1",
            "merchant_name": "Example Books",
            "merchant_tier": "enterprise",
            "service_level": "standard",
            "weight_kg": 1.0,
            "origin_gln": ORIGIN,
            "destination_gln": DESTINATION,
            "promised_delivery_at": promised.isoformat(),
        }
        self.parcel_feed.append(
            {
                "record_no": len(self.parcel_feed) + 1,
                "parcel_id": parcel_id,
                **defaults,
                **attributes,
            }
        )

    def serve(self, payload: str | None) -> None:
        """Append a raw payload to the scan feed at the next offset."""
        self.scan_feed.append(
            {"feed_offset": len(self.scan_feed) + 1, "payload": payload}
        )

    def scan(
        self,
        parcel_id: str,
        /,
        step: str,
        site: str,
        happened: datetime,
        accepted: datetime | None = None,
        event_id: str | None = None,
        **overrides: Any,
    ) -> str:
        """Append a scan to the feed, applying any payload overrides, and return its event ID."""
        offset = len(self.scan_feed) + 1
        accepted = accepted or happened
        biz_step, disposition, *_ = _STEPS_BY_LABEL.get(step, (step, "unlisted"))
        scan = {
            "event_id": event_id or f"e{offset:05}",
            "feed_offset": offset,
            "parcel_id": parcel_id,
            "event_time": happened,
            "record_time": accepted,
            "biz_step": biz_step,
            "disposition": disposition,
            "location_gln": site,
        }
        self.scans.append(with_load_metadata(scan, accepted))
        self.serve(make_scan_payload(scan, **overrides))
        return scan["event_id"]

    def ship(
        self, parcel_id: str, day: int, steps: int = len(JOURNEY), **attributes: Any
    ) -> list[str]:
        """Append a parcel and the first ``steps`` scans of its journey, and return their event IDs.

        In the full journey, the parcel is labelled at 06:00 and delivered on time the next day.
        """
        self.parcel(parcel_id, promised=at(day + 1, 18), **attributes)
        return [
            self.scan(parcel_id, step, site, at(day, 6 + hours))
            for step, site, hours in JOURNEY[:steps]
        ]

    def ship_daily(self, days: Iterable[int]) -> None:
        """Ship one parcel with ID ``P<day>`` on each given day."""
        for day in days:
            self.ship(f"P{day}", day)

    @property
    def feeds(self) -> Feeds:
        """The current contents of all feeds as DataFrames."""
        tables = ("scan_feed", "parcel_feed", "location_feed")
        return Feeds(
            *(
                make_dataframe(self.spark, table, getattr(self, table))
                for table in tables
            )
        )

    @property
    def steps(self) -> DataFrame:
        """The ``biz_steps`` lookup table."""
        return make_dataframe(self.spark, "biz_steps", BIZ_STEPS)

    def landed(self) -> dict[str, list[Record]]:
        """Return the expected landing tables and ``biz_steps`` after a full load, assuming all records are valid."""
        parcels = {
            row["parcel_id"]: row
            | {
                "promised_delivery_at": datetime.fromisoformat(
                    row["promised_delivery_at"]
                )
            }
            for row in self.parcel_feed
        }
        return {
            "scan_events": list(
                {scan["event_id"]: scan for scan in self.scans}.values()
            ),
            "parcels": [with_load_metadata(row, at(0)) for row in parcels.values()],
            "locations": list(
                {
                    row["gln"]: with_load_metadata(row, at(0))
                    for row in self.location_feed
                }.values()
            ),
            "biz_steps": BIZ_STEPS,
        }


_MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "timed out",
    '{"eventID": "cut',
    '{"eventID": "a"} trailing',
)
_INVALID_FIELDS = (
    {"eventID": None},
    {"eventID": 7},
    {"epcList": []},
    {"epcList": "urn:test:item:P1"},
    {"eventTime": "2026-02-30T00:00:00Z"},
    {"recordTime": ""},
    {"bizStep": "urn:"},
    {"bizLocation": "mobile"},
)
_NEW_FIELDS = (
    {"tempC": 4.5},
    {"tempC": "n/a"},
    {"parcelID": "a", "parcel_id": "b"},
    {"route2Stop": {"b": [1], "a": 2}},
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate all input tables from low-cardinality values so that ties and boundary cases are frequent."""
    rng, carrier = random.Random(seed), FakeCarrier()
    carrier.site(
        gln="0000000000044", name="South depot", location_type="Hub", country="XB"
    )
    sites = [*(row["gln"] for row in carrier.location_feed), HUB, "unlisted"]
    parcel_ids = [*(f"P{i}" for i in range(70)), "p1", "P1 ", "É", "e0", "%"]

    def generate_timestamp() -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))
        return (
            at(
                rng.choice([-1, 0, 0, 1, 14, 15, 30, 31, 45, 60, 75]),
                rng.choice([0, 0, 8, 12, 23]),
            )
            + jitter
        )

    def add_parcel(parcel_id: str | None, **attributes: Any) -> None:
        random_attributes = {
            "merchant_id": rng.choice(["M1", "M1", "M2", "m2"]),
            "merchant_name": rng.choice(["Example Books", 'Quote "and", comma', None]),
            "merchant_tier": rng.choice(["enterprise", "enterprise", "gold", None]),
            "service_level": rng.choice(
                ["express", "express", "standard", "standard "]
            ),
            "weight_kg": rng.choice([-1.0, 2.0, 10.0, float("nan"), None]),
            "origin_gln": rng.choice([*sites, None]),
            "destination_gln": rng.choice([*sites, DESTINATION, DESTINATION, None]),
        }
        carrier.parcel(
            parcel_id, generate_timestamp(), **random_attributes | attributes
        )

    def add_scan(event_id: str | None = None, **overrides: Any) -> None:
        parcel_id = "P0" if rng.random() < 1 / 3 else rng.choice(parcel_ids)
        step = rng.choice([*_STEPS_BY_LABEL, "arrived", "departed", "Delivering"])
        event_time = generate_timestamp()
        record_time = min(
            event_time
            + timedelta(hours=rng.choice([0, 0, 0, -1, 6, 12, 7 * 24, 8 * 24])),
            at(74),
        )
        carrier.scan(
            parcel_id,
            step,
            rng.choice(sites),
            event_time,
            record_time,
            event_id,
            **overrides,
        )

    for parcel_id in [*parcel_ids[:60], *parcel_ids[70:], "never scanned"]:
        add_parcel(parcel_id)
    for _ in range(700):
        add_scan()
    tables = carrier.landed()
    tables["scan_quarantine"] = [
        with_load_metadata(
            {"quarantine_key": f"q{i}", "violation": "missing_parcel_id"},
            generate_timestamp(),
        )
        | {
            "feed_offset": rng.choice([None, 0, 5, 600]),
            "event_id": rng.choice([None, "", scan["event_id"]]),
        }
        | {
            "payload": rng.choice(
                [
                    make_scan_payload(scan),
                    make_scan_payload(scan, eventID="new"),
                    rng.choice(_MALFORMED_PAYLOADS),
                ]
            )
        }
        for i, scan in enumerate(rng.choices(carrier.scans[:12], k=40))
    ]

    for _ in range(200):
        event_id = rng.choice([None, "e00001", rng.choice(carrier.scans)["event_id"]])
        add_scan(event_id, **rng.choice([{}] * 12 + [*_INVALID_FIELDS, *_NEW_FIELDS]))
    for payload in _MALFORMED_PAYLOADS * 2:
        carrier.serve(payload)
    for _ in range(40):
        add_parcel(
            rng.choice([*parcel_ids, "", None]),
            **rng.choice([{}, {}, {"promised_delivery_at": "soon"}]),
        )
    events = [
        {
            "event_id": rng.randrange(30),
            "ts": generate_timestamp().replace(tzinfo=None),
            "user_id": user_id,
            "value": 1.5,
        }
        | {
            "event_type": rng.choice(["view", "view", "", None]),
            "props": rng.choice(['{"k": 1}', None]),
        }
        for user_id in range(60)
    ]
    return tables | {
        "scan_feed": [*carrier.scan_feed[650:], *[carrier.scan_feed[800]] * 100],
        "parcel_feed": carrier.parcel_feed[40:],
        "location_feed": [
            *carrier.location_feed[1:],
            {"record_no": 9, "gln": HUB, "name": "", "location_type": "x"},
        ],
        "events": events,
    }
