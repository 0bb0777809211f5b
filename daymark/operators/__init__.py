"""DataFrame transformations.

Top-level modules are generic; subpackages contain the business logic. Columns prefixed with an
underscore are temporary and never appear in the output.
"""
