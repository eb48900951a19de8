"""Tests for starmill."""
