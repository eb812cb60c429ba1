"""Structured Streaming jobs that update the silver and gold tables as data arrives."""
