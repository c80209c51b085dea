"""Test suite for talentlake."""
