"""Whole jobs: package writing, export runs, reconciliation, delivery."""
