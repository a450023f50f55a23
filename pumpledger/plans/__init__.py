"""Batch jobs that keep the stored tables of a warehouse up to date."""
