"""Expression rules: dates, money, text, tags, links and custom fields.

Each rule exists as a ``*_sql`` builder of Spark SQL text and as a Column
function taking a column name.
"""

from ticketlake.functions.custom_fields import custom_field_value, custom_field_values
from ticketlake.functions.money import (
    blank_to_null,
    money_amount,
    nan_to_null,
    parse_decimal_comma,
    strip_currency,
)
from ticketlake.functions.text import (
    clean_tags,
    is_closed,
    is_open,
    link_ids_text,
    normalize_status,
    parent_child_flag,
    split_tags,
    text_or_empty,
)
from ticketlake.functions.timestamps import (
    custom_local_date,
    day_first_to_iso,
    format_day_first,
    hour_start,
    hours_between,
    parse_day_first_date,
    parse_iso_timestamp,
    shift_to_local,
    to_local_date,
    truncate_to_second,
    window_bounds,
)

__all__ = [
    "blank_to_null", "clean_tags", "custom_field_value", "custom_field_values", "custom_local_date",
    "day_first_to_iso", "format_day_first", "hour_start", "hours_between", "is_closed", "is_open",
    "link_ids_text", "money_amount", "nan_to_null", "normalize_status", "parent_child_flag",
    "parse_day_first_date", "parse_decimal_comma", "parse_iso_timestamp", "shift_to_local",
    "split_tags", "strip_currency", "text_or_empty", "to_local_date", "truncate_to_second",
    "window_bounds",
]
