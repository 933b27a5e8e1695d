"""Composed jobs: the datamart load, its updates, and the named queries."""
