"""Tests for the meshgauge library."""
