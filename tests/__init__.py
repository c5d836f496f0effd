"""Tests for ledgerflow."""
