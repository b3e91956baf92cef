"""Runnable jobs and reports: each takes a session and the folder holding the tables."""
