"""Inputs and outputs: Parquet tables, raw landing files, CSV report folders, staged tables."""
