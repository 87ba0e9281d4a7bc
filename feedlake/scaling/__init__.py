"""Skew handling and fault tolerance for data dominated by a single file, key or group.

This package is domain-agnostic: it contains no feed or banking logic.
"""
