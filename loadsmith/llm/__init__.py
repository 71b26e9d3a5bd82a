"""Operators that turn raw web text and chats into language-model training data."""
