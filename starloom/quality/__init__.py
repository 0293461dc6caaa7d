"""Audits that measure data quality issues in the raw tables and reconcile totals."""
