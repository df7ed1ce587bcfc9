"""Data sources and storage: input tables, the data lake and pipeline state."""
