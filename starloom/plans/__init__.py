"""Jobs that maintain several tables: full rebuilds and incremental refreshes."""
