"""Jobs that load, correct and publish the stored tables. Each can be safely rerun after an interruption."""
