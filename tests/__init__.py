"""Tests of the rowwatch library."""
