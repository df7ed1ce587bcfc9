"""Parcel tracking analytics on Spark: from raw scan feeds to a validated service scorecard."""
