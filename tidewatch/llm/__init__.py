"""Text and embedding preprocessing for LLM training. Nothing else in the library depends on this package.

Operators read only their documented columns and ignore all others, regardless of name. When an operator
passes input columns through, an output column overwrites any input column with the same name.
"""
