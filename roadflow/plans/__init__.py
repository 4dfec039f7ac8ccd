"""Whole jobs: each reads the stored tables it needs from a data folder."""
