"""Batch jobs grouped by domain. A ``.sql`` file named after a job defines its expected result in plain SQL."""
