"""Structured Streaming jobs: continuous cart refinement and revenue, and a run monitor."""
