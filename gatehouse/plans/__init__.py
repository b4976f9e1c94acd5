"""Runnable jobs and query entry points over a folder of landed tables."""
