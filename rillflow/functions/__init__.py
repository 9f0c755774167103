"""Column expressions shared by the jobs. Everything here returns a ``Column`` and runs
inside whole-stage code generation; no Python runs per row."""

from rillflow.functions.parse import int_field, number_field, jvm_trim
from rillflow.functions.render import double_text, tuple_text
from rillflow.functions.text import split_single_space, split_whitespace_runs

__all__ = [
    "int_field",
    "number_field",
    "jvm_trim",
    "double_text",
    "tuple_text",
    "split_single_space",
    "split_whitespace_runs",
]
