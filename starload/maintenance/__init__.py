"""Maintenance jobs beyond the insert-only load: corrections, history, and tables derived from the star schema."""
