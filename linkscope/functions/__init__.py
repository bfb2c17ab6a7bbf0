"""Column expressions shared by the readers and operators (all JVM-side, no Python UDFs)."""

from linkscope.functions.text import (
    case_fold,
    is_upper_tag,
    java_double_string,
    parse_double,
    parse_long,
    split_dropping_trailing,
    strip_white_space,
)
