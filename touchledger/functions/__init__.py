"""Column expressions: text, dates, money and naming-convention decoders."""

from touchledger.functions.dates import (
    clock_text,
    epoch_day,
    month_cutoff,
    month_start,
    parse_call_datetime,
    parse_form_datetime,
    parse_job_date,
    utc_date,
)
from touchledger.functions.money import MEASURE, booked_flag, measure, parse_amount, zero_measure
from touchledger.functions.naming import (
    campaign_of,
    conversion_source_of,
    conversion_type_of,
    geography_of,
    is_location_visit,
    middle_segment,
    tactic_of,
)
from touchledger.functions.text import (
    extract,
    has_digit,
    phone_digits,
    reorder_last_first,
    split_list,
    strip,
    title_case,
)

__all__ = [
    "MEASURE",
    "booked_flag",
    "campaign_of",
    "clock_text",
    "conversion_source_of",
    "conversion_type_of",
    "epoch_day",
    "extract",
    "geography_of",
    "has_digit",
    "is_location_visit",
    "measure",
    "middle_segment",
    "month_cutoff",
    "month_start",
    "parse_amount",
    "parse_call_datetime",
    "parse_form_datetime",
    "parse_job_date",
    "phone_digits",
    "reorder_last_first",
    "split_list",
    "strip",
    "tactic_of",
    "title_case",
    "utc_date",
    "zero_measure",
]
