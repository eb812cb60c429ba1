"""Ingest feed responses into the raw zone and load them into silver as typed ticks."""
