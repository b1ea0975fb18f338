"""Reusable event-history operators.

Every operator takes and returns DataFrames, uses built-in expressions only and
never collects data to the driver.  Column names are parameters, so the
operators know nothing about loyalty cards.
"""
