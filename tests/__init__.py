"""Tests of the isobar package."""
