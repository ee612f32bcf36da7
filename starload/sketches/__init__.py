"""Approximate jobs that use compact, mergeable sketches with documented error bounds."""
