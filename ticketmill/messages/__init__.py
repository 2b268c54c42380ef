"""Analyses of message bodies, which are stored only in the raw layer."""
