"""Detailed reports on optimizer proposals: channels, backhaul, coverage and convergence."""
