"""Column expressions. Every function returns a native Spark ``Column``; none runs Python per row."""

from pedalwise.functions.parsing import (
    extract_year_text, iso_timestamp, parse_coordinate, parse_mixed_date, to_day,
)
from pedalwise.functions.privacy import (
    fake_name, generalize_location, hash_seed, hmac_sha256, mask_phone, pseudonymize_id,
)
from pedalwise.functions.temporal import (
    add_seconds, duration_micros, duration_minutes, epoch_micros, rounded_mean_minutes,
)
from pedalwise.functions.text import standardize_category, strip_unicode_space, title_case

__all__ = [
    "add_seconds", "duration_micros", "duration_minutes", "epoch_micros", "extract_year_text",
    "fake_name", "generalize_location", "hash_seed", "hmac_sha256", "iso_timestamp",
    "mask_phone", "parse_coordinate", "parse_mixed_date", "pseudonymize_id",
    "rounded_mean_minutes", "standardize_category", "strip_unicode_space", "title_case",
    "to_day",
]
