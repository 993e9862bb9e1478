"""End-to-end jobs that read sources and update tables. Each is safe to interrupt and rerun."""
