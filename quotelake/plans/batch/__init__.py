"""Resumable end-to-end batch job, from fetched pages to gold tables."""
