"""Structured Streaming versions of the load, and results that are updated incrementally as sales arrive.

Each ``*_writer`` function takes a streaming DataFrame and returns a writer; the caller sets the trigger and
checkpoint location. Each ``stream_*`` job replays stored data through such a writer, with a restart midway.
"""
