"""The star schema: dimensions, facts, the monthly aggregate and history tables."""
