"""Operators that turn raw web text into language-model training data."""
