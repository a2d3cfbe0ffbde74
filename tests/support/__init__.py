"""Test data, pure-Python reference implementations of the rules, and result comparison helpers."""
