"""Find the months available at the source and download them to the landing zone."""

import logging

from pyspark.sql import DataFrame

from meterbook.functions.periods import Month
from meterbook.plans.ingest import requested_months
from meterbook.session import create_local_df
from meterbook.sources.landing import Landing, FetchRequest, Source
from meterbook.sources.monthly_files import count_rows_by_file

log = logging.getLogger(__name__)

_LANDED_COLUMNS = {
    "year_month": "string",
    "source_name": "string",
    "landed_name": "string",
    "row_count": "bigint",
    "size_bytes": "bigint",
}


def find_available_months(
    requested: DataFrame, source: Source
) -> dict[Month, FetchRequest]:
    """Probe the source for the requested months; return the available ones and log the rest."""
    months = source.with_urls(requested)
    responses = {response.url: response for response in source.probe(months).collect()}
    available = {}
    for row in months.collect():
        month, response = Month(row.file_year, row.file_month), responses[row.url]
        if response.http_status == 200:
            available[month] = FetchRequest(
                row.url, row.landed_name, response.size_bytes, response.version
            )
        else:
            log.warning("%s is not available (status %s)", month, response.http_status)
    return available


def land_available(
    source: Source, landing: Landing, start_period: str | None, end_period: str | None
) -> DataFrame:
    """Download every available month in a range without loading it, and list the landed files."""
    spark = landing.spark
    available = find_available_months(
        requested_months(spark, start_period, end_period), source
    )
    file_sizes = landing.fetch(list(available.values()))
    row_counts = count_rows_by_file(spark, list(file_sizes))
    files = [
        (
            str(month),
            url.rpartition("/")[2],
            name,
            row_counts.get(name, 0),
            file_sizes[landing.path(name)],
        )
        for month, (url, name, *_) in available.items()
    ]
    return create_local_df(spark, files, _LANDED_COLUMNS)
