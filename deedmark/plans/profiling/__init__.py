"""Data profiling of all whole-apartment purchases, regardless of date and before anomalies are excluded.

These reports provide the evidence for the cleaning rules and feature selection.
"""
