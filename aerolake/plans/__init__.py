"""Compositions of operators into the warehouse's jobs: marts, ingest, loads, reports."""
