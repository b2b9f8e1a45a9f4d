"""Persist reports of read failures so they remain available after the job ends."""

import logging
import uuid

from pyspark.sql import DataFrame

from yearbook.functions.times import utc_now
from yearbook.storage.folders import get_shared_dir

logger = logging.getLogger(__name__)

REPORTS_DIR_KEY = "spark.yearbook.reports.dir"


def write_failure_report(failures: DataFrame, input_kind: str) -> str | None:
    """Write all failures to a new Parquet table, log the count and path, and return the path.

    Reports are written under ``spark.yearbook.reports.dir``, which defaults to ``yearbook-reports`` in the shared
    directory, and are never deleted. If there are no failures, write nothing and return ``None``.
    """
    if not (count := failures.count()):
        return None
    spark = failures.sparkSession
    reports_dir = (
        spark.conf.get(REPORTS_DIR_KEY, None)
        or f"{get_shared_dir(spark)}/yearbook-reports"
    )
    path = f"{reports_dir}/{utc_now():%Y%m%dT%H%M%S}-failed-{input_kind}-{uuid.uuid4().hex[:8]}"
    failures.write.parquet(path)
    logger.warning(
        "Could not read %d %s. They are listed in %s", count, input_kind, path
    )
    return path
