"""Tests for the operators that prepare text for language-model training."""
