"""Column expressions used across the jobs; all are built-in Spark functions."""

from talkshelf.functions.durations import (
    DURATION_PATTERN,
    duration_category,
    format_duration,
    parse_seconds,
)
from talkshelf.functions.text import normal_tag, publish_month, speaker_names
from talkshelf.functions.responses import decode_cards, decode_responses, response_outcome

__all__ = [
    "DURATION_PATTERN",
    "duration_category",
    "format_duration",
    "parse_seconds",
    "normal_tag",
    "publish_month",
    "speaker_names",
    "decode_cards",
    "decode_responses",
    "response_outcome",
]
