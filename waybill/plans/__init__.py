"""Multi-step jobs: full and incremental builds, repairs and the scheduled run."""
