"""Column expressions for cleansing the raw extracts (all built-in Spark functions)."""

from .codes import (classify_by_keyword, decode_resident_number, map_code_lists, map_codes,
                    operator_concept, route_exam, value_concept)
from .numbers import (body_mass_index, drug_end_date, drug_quantity, extract_number,
                      positive_number, split_range, to_number, to_whole_number)
from .text import (code_stem, composite_key, cut_at, is_blank, is_null_token, key_part,
                   null_if_token, pad_left, postcode_prefix, strip_ws)
from .times import (midnight, month_of, null_far_future, open_end, open_start, parse_compact_date,
                    parse_compact_time, parse_day, parse_meridiem_time,
                    parse_split_time, wall_micros)

__all__ = [
    "classify_by_keyword", "code_stem", "composite_key", "cut_at",
    "drug_end_date", "drug_quantity", "is_blank",
    "is_null_token", "key_part", "map_code_lists", "map_codes", "midnight", "month_of",
    "null_far_future", "null_if_token", "open_end", "open_start", "operator_concept", "pad_left",
    "parse_compact_date", "parse_compact_time", "parse_day", "parse_meridiem_time",
    "parse_split_time", "positive_number", "postcode_prefix", "route_exam", "split_range",
    "strip_ws", "to_whole_number", "value_concept", "wall_micros",
]
