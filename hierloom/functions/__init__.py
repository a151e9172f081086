"""Column expressions: keys as text, integer cleaning and age bands."""

from hierloom.functions.expressions import (
    age_band, cast_nested_int, composite_key, fill_falsy_int, sentinel_to_int)

__all__ = ["age_band", "cast_nested_int", "composite_key", "fill_falsy_int", "sentinel_to_int"]
