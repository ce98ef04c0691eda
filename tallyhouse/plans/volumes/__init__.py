"""Incoming transaction volume, from ledger postings and from the monthly tables."""
