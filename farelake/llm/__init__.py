"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

from farelake.session import register_module_by_value

register_module_by_value(__name__)
