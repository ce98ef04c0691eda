"""Deposit and credit balances per customer, compared over time and across currencies."""
