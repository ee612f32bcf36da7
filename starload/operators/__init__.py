"""Reusable DataFrame operators for building jobs. All avoid concentrating a hot key in a single task."""
