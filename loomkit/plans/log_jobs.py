"""Jobs over the log files among ``text_files``.

A log line reads ``YYYY-MM-DD HH:MM:SS LEVEL COMPONENT: MESSAGE``. Lines of any
other form are set aside with their file and line number, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.text import lines_of
from loomkit.session import work_dir
from loomkit.sources.files import write_parquet
from loomkit.sources.tables import read_table

LOG_SUFFIX = ".log"
# Date and time, level and component; the message may hold anything, line breaks of other systems included.
LOG_LINE = r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ :]+) ([^ :]+): .*\z"
HOUR = 3600


def parsed_log_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``at`` (UTC), ``level`` and ``component``; ``at`` is NULL for an invalid line.

    Dates and times that do not exist, such as February 30, make a line invalid.
    """
    written, level, component = (F.regexp_extract("line", LOG_LINE, i) for i in (1, 2, 3))
    at = F.when(written != "", F.concat(written, F.lit("Z")).try_cast("timestamp"))
    return lines.select("*", at.alias("at"), level.alias("level"), component.alias("component"))


def log_hourly_report(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Log lines per hour, component and level; invalid lines go to ``quarantine_out``.

    The counts and the lines set aside (``path``, ``line_no``, ``line``) add up to
    all lines of all log files.
    """
    logs = read_table(spark, folder, "text_files", "path", "content").where(F.col("path").endswith(LOG_SUFFIX))
    lines = parsed_log_lines(lines_of(logs))
    write_parquet(lines.where("at IS NULL").select("path", "line_no", "line"), quarantine_out or work_dir(spark, "log-quarantine"))
    seconds = F.unix_seconds("at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR))).alias("hour")
    return lines.where("at IS NOT NULL").groupBy(hour, "component", "level").agg(F.count(F.lit(1)).alias("cnt"))
