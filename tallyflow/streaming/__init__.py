"""Streaming and restartable jobs: bucketed commit-log state, document and record streams, counts streams."""
