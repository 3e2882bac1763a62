"""Relational operators over DataFrames: rollups, joins, checks and profiles."""
