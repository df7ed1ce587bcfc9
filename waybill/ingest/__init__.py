"""Feed ingestion into landing tables: parsing, data contract validation, quarantine and cursor tracking."""
