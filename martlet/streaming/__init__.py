"""Structured Streaming jobs that keep staged orders, daily order totals and
the current item catalog up to date as raw files arrive."""
