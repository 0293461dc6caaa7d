"""Zip prefix jobs for location cleaning, distance analysis and hub placement."""
