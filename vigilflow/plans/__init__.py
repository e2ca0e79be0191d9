"""Whole jobs: the bronze-to-gold batch run, refreshes, publication and checks."""
