"""Operators that turn raw text into LLM training data. The rest of the library does not depend on them."""
