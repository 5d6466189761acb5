"""Scalar column functions: epoch time, calendar periods, statuses."""
