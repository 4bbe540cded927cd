"""Whole jobs over a lake folder: reports, audited runs, silver refreshes and maintenance."""
