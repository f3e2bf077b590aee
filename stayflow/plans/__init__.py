"""Composed jobs: feature tables, scoring, reports and capacity planning."""
