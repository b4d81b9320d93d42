"""Shared test inputs, pure-Python reference implementations and comparison helpers."""
