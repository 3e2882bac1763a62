"""Composed plans: the order feature dataset, reports, validation and rebuilds."""
