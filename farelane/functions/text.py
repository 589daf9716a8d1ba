"""Line formatting for the text reports."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.times import MINUTE, to_millis

# Downstream consumers of the reports depend on these exact formats.
IDLE_ALERT_TEMPLATE = "ALERT TIME IDLE BIGGER THAN {minutes} MINUTES: "
WINDOW_LABEL_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"
ROUTES_FOOTER = "(-------------------------------------%s,0)"
TAXI_FOOTER = "(---------------------%s,0.0)"


def format_result_line(key: str | Column, value: str | Column) -> Column:
    """Format a result line as `(key,value)`."""
    return F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))


def format_route_label() -> Column:
    """Format a route for reports, with y before x, e.g. `163.0155.0161.0157.0`."""
    return F.concat_ws(
        ".0",
        "start_cell_y",
        "start_cell_x",
        "ending_cell_y",
        "ending_cell_x",
        F.lit(""),
    )


def format_window_label(duration: timedelta) -> Column:
    """The end of the window that begins at `window_start`, as `Fri Mar 01 09:30:00 UTC 2024`."""
    return F.date_format(F.col("window_start") + duration, WINDOW_LABEL_FORMAT)


def format_idle_alert(idle_ms: str, threshold: timedelta) -> Column:
    """Format the alert for reaching `threshold`, ending with the idle time in whole minutes."""
    prefix = IDLE_ALERT_TEMPLATE.format(minutes=threshold // MINUTE)
    return F.concat(F.lit(prefix), F.expr(f"{idle_ms} DIV {to_millis(MINUTE)}"))


def is_footer(column: str) -> Column:
    """Check whether the report line in `column` is a window footer."""
    label_pattern = r"\w{3} \w{3} \d\d \d\d:\d\d:\d\d UTC \+?\d+"
    return F.col(column).rlike(
        "|".join(
            f"^{re.escape(footer) % label_pattern}$"
            for footer in (ROUTES_FOOTER, TAXI_FOOTER)
        )
    )
