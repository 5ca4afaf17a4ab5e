"""Watermark-based incremental loading: copy changes since the last run, with safe restarts."""
