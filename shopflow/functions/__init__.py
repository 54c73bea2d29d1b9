"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from shopflow.functions.json import (
    as_int, as_long, json_map, json_field, first_present, is_integer_text,
)
from shopflow.functions.periods import (
    CLICK_GRAINS, ORDER_GRAINS, local_date, period, click_periods,
)
from shopflow.functions.text import (
    blank_to_null, has_visible_char, concat_skip_nulls,
)

__all__ = [
    "as_int", "as_long", "json_map", "json_field", "first_present", "is_integer_text",
    "CLICK_GRAINS", "ORDER_GRAINS", "local_date", "period", "click_periods",
    "blank_to_null", "has_visible_char", "concat_skip_nulls",
]
