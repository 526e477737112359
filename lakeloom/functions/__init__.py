"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from lakeloom.functions.columns import (
    END_OF_TIME,
    at,
    code_form,
    cut_text,
    days_between,
    first_non_latin,
    has_non_latin,
    mask_email,
    months_between_starts,
    natural_key,
    null_safe_equal,
    score_tenths,
    sentence,
    tenths_to_score,
    trim_trailing,
)

__all__ = [
    "END_OF_TIME",
    "at",
    "code_form",
    "cut_text",
    "days_between",
    "first_non_latin",
    "has_non_latin",
    "mask_email",
    "months_between_starts",
    "natural_key",
    "null_safe_equal",
    "score_tenths",
    "sentence",
    "tenths_to_score",
    "trim_trailing",
]
