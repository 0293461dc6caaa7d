"""Jobs that inspect landed CSV files and load them into raw tables."""
