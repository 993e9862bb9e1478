"""Operators that turn raw documents and web pages into training data for language models.

All operators follow the same conventions. Null text is treated as empty, and text is never
truncated. An operator reads only the columns it names, so extra columns cannot cause name
collisions, and empty input produces empty output. Unless documented otherwise, rows are processed
independently: duplicate rows produce duplicate results, and null IDs are passed through.
"""
