"""Readers for the warehouse tables, landed feed payloads and catalogs."""
