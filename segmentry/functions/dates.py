"""Calendar rules of a refresh, as SQL text."""

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def window_start_date(end: str, years: str) -> str:
    """The first day of the window of ``years`` years that ends on ``end``."""
    return f"date_add(add_months({end}, -12 * ({years})), 1)"


def previous_month_end(end: str, months: str) -> str:
    """The last day of the month that lies ``months`` months before the month of ``end``."""
    return f"last_day(add_months({end}, -({months})))"


def format_date_tag(*dates: str) -> str:
    """Dates as ``yyyyMMdd``, joined by underscores, as they appear in file and folder names."""
    tags = ", ".join(f"date_format({date}, 'yyyyMMdd')" for date in dates)
    return f"concat_ws('_', {tags})"


def parse_date_tag(tag: str) -> str:
    """The date that ``yyyyMMdd`` stands for, or null if the calendar has no such day."""
    parts = f"substr({tag}, 1, 4), substr({tag}, 5, 2), substr({tag}, 7, 2)"
    return f"try_cast(concat_ws('-', {parts}) AS date)"


def utc_date(timestamp: str) -> str:
    """The UTC day of a timestamp, whatever the time zone of the session."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
