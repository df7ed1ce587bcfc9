"""The star schema: staging views, dimensions, both fact tables and the scorecard."""
