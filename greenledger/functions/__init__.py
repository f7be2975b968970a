"""Column expressions: date parsing and rendering, exact decimals, name folding."""

from greenledger.functions.dates import (
    COMPACT_FORMAT,
    DAY_FIRST_CANONICAL,
    DAY_FIRST_FORMAT,
    ISO_FORMAT,
    calendar_parts,
    parse_compact_date,
    parse_day_first_date,
    parse_iso_date,
    parse_date_strict,
    render_date,
    to_date,
    weekday_name,
)
from greenledger.functions.numbers import (
    allocate_evenly,
    double_to_decimal,
    exact_decimal,
    fits_decimal,
    line_revenue,
    nan_to_null,
    require_not_null,
    strict_decimal,
)
