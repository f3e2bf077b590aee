"""Readers and writers: raw clinical tables, CSV deliveries, requests, reports."""
