"""Tests for the corpus operators. All texts, pages, vectors and personal data used here are synthetic."""
