"""Batch operators over transaction DataFrames."""
