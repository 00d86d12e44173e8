"""Tests of the candlewick library."""
