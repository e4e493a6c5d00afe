"""Advertising reports over ads, sites and placements, as PySpark DataFrame plans.

See ``adtally.queries`` for one entry point per query and README.md for the rules.
"""
