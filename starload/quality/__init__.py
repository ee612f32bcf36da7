"""Data quality jobs: pre-load checks on the source feed and post-load checks on the warehouse."""
