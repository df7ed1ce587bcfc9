"""Data governance: masking, retention, erasure and exports."""
