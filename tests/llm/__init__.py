"""Tests for the corpus operators. All texts, toxic language and credentials in them are synthetic."""
