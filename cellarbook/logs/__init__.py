"""Concatenate rotated log files, reconstruct their entries and audit both."""
