"""Tests for the corpus operators. All texts, chat turns, URLs and credentials are synthetic."""
