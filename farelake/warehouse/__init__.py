"""Maintenance jobs for the flight store and its derived tables."""
