"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes all input that has arrived since its last run with the same output directory, then
stops and returns the output table. No job uses a watermark: guide payments and duplicate requests can
arrive arbitrarily late, and late data must not be dropped.
"""
